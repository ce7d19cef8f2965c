"""Batch top-k retrieval from ranked lists, excluding the items each user already owns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from tracktally.functions.arithmetic import floor_div
from tracktally.operators.joins import join_on, lookup
from tracktally.operators.ranking import running_totals
from tracktally.sources.scratch import materialize, materialize_for_reuse

_MIN_PAGE_SIZE = 64


class RankedLists:
    """One ranked list of ``entries`` per ``by`` group, sorted by ``order`` and then ``item``.

    The lists are paginated to avoid joining each user to an entire list.
    """

    def __init__(
        self,
        entries: DataFrame,
        item: str,
        order: Sequence[Column],
        by: Sequence[str] = (),
    ):
        self._item, self._by = item, list(by)
        ranked = running_totals(entries, [*order, item], {"position": lit(1)}, by)
        self._entries = materialize(ranked)

    def first_unowned(
        self, users: DataFrame, owned: DataFrame, user_col: str, k: int
    ) -> DataFrame:
        """Join each user to their top ``k`` unowned entries, and possibly a few lower-ranked ones.

        ``users`` has one row per ``user_col`` and list; ``owned`` has those keys and the item.
        Reads the first page, plus the page after any with fewer than ``k`` unowned entries.
        """
        page_size = max(k, _MIN_PAGE_SIZE)
        entries = self._entries.withColumn(
            "page", floor_div(col("position") - 1, page_size)
        )
        page_keys = [*self._by, "page"]
        user_keys = [user_col, *self._by]
        value_cols = entries.drop("position", *page_keys).columns
        pages = entries.groupBy(*page_keys).agg(
            sort_array(collect_list(struct("position", *value_cols))).alias("entries")
        )
        positions = entries.select(*page_keys, self._item, "position")
        owned = owned.select(*user_keys, self._item)
        if not self._by:
            owned = self._within_reach(owned, user_col, page_size, k)
        owned_positions = materialize_for_reuse(
            lookup(owned, positions, [*self._by, self._item])
            .groupBy(user_col, *page_keys)
            .agg(collect_set("position").alias("taken"))
        )
        exhausted_pages = owned_positions.where(size("taken") > page_size - k)
        next_page_ids = exhausted_pages.select(
            *user_keys, (col("page") + 1).alias("page")
        )
        next_pages = lookup(next_page_ids, users, user_keys)
        first_pages = users.withColumn("page", lit(0))
        user_pages = join_on(
            first_pages.unionByName(next_pages),
            owned_positions,
            [user_col, *page_keys],
            "left",
        )
        return (
            lookup(user_pages, pages, page_keys, keys_like=first_pages)
            .withColumn("taken", coalesce("taken", array()))
            .select(
                *users.columns,
                "taken",
                inline(F.slice("entries", 1, size("taken") + k))
            )
            .where(~array_contains("taken", col("position")))
            .drop("taken")
        )

    def _within_reach(
        self, owned: DataFrame, user_col: str, page_size: int, k: int
    ) -> DataFrame:
        """Filter ``owned`` to first-page items, plus all items of users who need further pages.

        Applies to a single list. Most users need one page, so their other rows are never shuffled.
        """
        first_page = self._entries.where(col("position") <= page_size).select(
            self._item
        )
        top_owned = join_on(owned, broadcast(first_page), [self._item], "left_semi")
        multi_page_users = (
            top_owned.groupBy(user_col).count().where(col("count") > page_size - k)
        )
        multi_page_owned = lookup(
            owned, materialize(multi_page_users), user_col, "left_semi"
        )
        return materialize_for_reuse(top_owned.unionByName(multi_page_owned))
