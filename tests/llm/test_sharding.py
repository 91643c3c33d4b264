import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

from closingbell.llm import queries, sharding
from closingbell.llm.sharding import assign_shards, write_shards
from closingbell.llm.tables import Corpus
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(n: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[n]
        return min(
            max(solve(split, num_parts - 1), prefix_sums[n] - prefix_sums[split])
            for split in range(n + 1)
        )

    return solve(len(sizes), num_shards)


def shard_sizes(rows) -> Counter:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("shards, totals_at_once", [(1, 2**14), (7, 2**14), (5, 16)])
def test_minimizes_max_shard_size(spark, shards, totals_at_once):
    rng = random.Random(shards)
    texts = [f"{i % 200} " * (1 + i % 200 * 7919 % 53) for i in range(260)]
    docs = documents(spark, enumerate(rng.sample(texts, 250)))
    with mock.patch.object(sharding, "_TOTALS_AT_ONCE", totals_at_once):
        sharded_df = assign_shards(docs, shards)
    sort_key = shiftrightunsigned(xxhash64(lit(0), isnull("text"), "text"), 1)
    rows = sharded_df.orderBy(sort_key).collect()
    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text] += row["size"]
    assert max(shard_sizes(rows).values()) == optimal_max_shard_size(
        [*group_sizes.values()], shards
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert len({(row.text, row.shard) for row in rows}) == len(group_sizes)


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    docs = documents(
        spark, ((i, "same" if i % 3 == 0 else f"{i:04d}") for i in range(3000))
    )
    sizes = sorted(shard_sizes(assign_shards(docs, 9).collect()).values())
    assert sizes[-1] == 5 * 1000
    assert len(sizes) == 9 and sizes[-2] <= 5 * 2000 / 7 + 5


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = documents(spark, ((i, f"text {i % 90}") for i in range(300)))
    with settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        repartitioned_rows = collect_sorted_rows(assign_shards(docs.repartition(7), 4))
    assert collect_sorted_rows(assign_shards(docs, 4)) == repartitioned_rows


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "Shard", "size", "slot"
    )
    sharded_df = assign_shards(docs, 16)
    rows = sharded_df.collect()
    shard_sizes(rows)
    assert sorted(row["size"] for row in rows) == sorted(
        len((text or "").encode()) + 1 for _, text in edge_case_rows()
    )
    assert len({row.shard for row in rows if row.text is None}) == 1
    assert_extra_columns_preserved(sharded_df)
    assert assign_shards(docs.limit(0), 3).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ((i, f"t{i}") for i in range(60))), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots and slots == list(range(len(slots)))


def test_query_shards_every_document_without_python_udfs(spark, sample_tables):
    result = queries.minimax_shards(spark, sample_tables)
    texts = {
        row.doc_id: row.text.encode()
        for row in Corpus(spark, sample_tables).documents.collect()
    }
    rows = result.collect()
    assert sorted((row.doc_id, row["size"], row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shard_sizes(rows)
    assert (
        set(sizes) == set(range(16)) and max(sizes.values()) < 1.1 * sizes.total() / 16
    )
    assert "Python" not in get_executed_plan(result)
