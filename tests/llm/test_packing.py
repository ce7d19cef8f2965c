import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_documents
from tests.support import create_df
from tracktally.llm import packing
from tracktally.llm.encoding import tokenizer_file
from tracktally.llm.packing import (
    pack_best_fit,
    tokenize_into_pieces,
    assemble_sequences,
)

TOKENIZER = "word_bpe_49k.json"


def make_pieces(spark, lengths):
    data = [(doc_id, 0, length, "mine") for doc_id, length in enumerate(lengths)]
    return create_df(
        spark, "doc_id bigint, piece int, length bigint, size string", data
    )


def collect_validated_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the doc ids per sequence."""
    doc_ids_by_sequence = defaultdict(list)
    sequence_lengths = Counter()
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        doc_ids_by_sequence[row.sequence_id].append(row.doc_id)
    assert max(sequence_lengths.values()) <= capacity
    return sorted(doc_ids_by_sequence.values())


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_assigns_each_piece_to_best_fit_sequence(spark):
    packed_df = pack_best_fit(make_pieces(spark, [6, 7, 8, 10, 2, 3, 4]), 10)
    assert collect_validated_sequences(packed_df, 10) == [[0, 6], [1, 5], [2, 4], [3]]
    assert packed_df.select("size").distinct().collect() == [("mine",)]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(4.5, 1)) + 1, 512),
        lambda rng: rng.choice([1, 1, 2]),
        lambda rng: 171,
    ],
    ids=["natural", "tiny", "all tied"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, draw):
    rng = random.Random(6)
    lengths = [draw(rng) for _ in range(3_000)]
    sequences = collect_validated_sequences(
        pack_best_fit(make_pieces(spark, lengths), 512), 512
    )
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))
    assert len(sequences) <= 1.003 * sequential_best_fit(lengths, 512)


def test_packing_is_independent_of_range_partitioning(spark, monkeypatch):
    rng = random.Random(7)
    pieces_df = make_pieces(
        spark, [rng.choice([5, rng.randint(1, 16)]) for _ in range(900)]
    )
    single_range_result = collect_validated_sequences(pack_best_fit(pieces_df, 16), 16)
    monkeypatch.setattr(packing, "RANGE_ROWS", 0)
    assert (
        collect_validated_sequences(pack_best_fit(pieces_df.repartition(5), 16), 16)
        == single_range_result
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="must be from 1 to 10"):
        pack_best_fit(make_pieces(spark, [3, length]), 10)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = tokenizer_file(TOKENIZER)
    packed_df = pack_best_fit(
        tokenize_into_pieces(edge_case_documents(spark), path, 256, end_id=1), 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _, _ in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(token_ids), 256)
        expected.update(
            (doc_id, start // 256, start, *token_ids[start : start + 256])
            for start in starts
        )
    assert actual == expected


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        edge_case_documents(spark, []), tokenizer_file(TOKENIZER), 8, end_id=1
    )
    assert assemble_sequences(pack_best_fit(pieces_df, 8)).collect() == []
