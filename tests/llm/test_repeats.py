"""A row duplicated across half of a corpus must not cause partition skew. All texts are synthetic."""

import pytest

from launchlens.llm import exact, lines, mixing, simhash
from launchlens.llm.repeats import add_global_row_number
from launchlens.runtime import stage
from tests.comparing import get_physical_plan, collect_sorted_rows

ROWS = 8000


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus: every other row has a null id and the same text, and differs only in `url`."""
    df = spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        r"concat(md5(string(id * (id % 2))), '\nfooter') AS text",
        "'web' AS source",
        "sha2(string(id), 512) AS url",
    )
    return stage(df, "docs")


@pytest.fixture(autouse=True)
def like_a_large_cluster(configure):
    """Disable automatic broadcast joins and lower the AQE partition size thresholds to 64 kB."""
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.advisoryPartitionSizeInBytes": "64k",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "adaptive.skewJoin.skewedPartitionFactor": "2",
            "adaptive.coalescePartitions.enabled": "false",
        }
    )


def assert_balanced_partitions(df, expected_count):
    """Assert that `df` has `expected_count` rows and no partition holds over a quarter of them."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    assert len(partition_ids) == expected_count
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        <= expected_count / 4
    )


def test_row_numbering_spreads_ties_across_partitions(docs):
    numbered_df = add_global_row_number(docs, ["doc_id"])
    assert_balanced_partitions(numbered_df, ROWS)
    tied_positions = collect_sorted_rows(
        numbered_df.filter("doc_id IS NULL"), "position"
    )
    assert tied_positions == [(position,) for position in range(1, ROWS // 2 + 1)]


def test_common_line_removal_avoids_skew(docs):
    cleaned_df = lines.drop_common_lines(docs)
    assert_balanced_partitions(cleaned_df, ROWS)
    assert collect_sorted_rows(
        cleaned_df.selectExpr("length(text)", "n_dropped").distinct()
    ) == [(32, 1)]


@pytest.mark.parametrize(("share", "copies"), [(2, [(2,)]), (1.5, [(1,), (2,)])])
def test_mixing_upsamples_duplicates_evenly_without_skew(docs, share, copies):
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]), share=share)
    mixed_df = mixing.apply_mix(docs, plan)
    assert_balanced_partitions(mixed_df, ROWS * share)
    assert (
        collect_sorted_rows(mixed_df.groupBy("url").count().select("count").distinct())
        == copies
    )


@pytest.mark.parametrize(
    "drop", [exact.drop_exact_duplicates, simhash.drop_near_duplicates]
)
def test_partially_deduplicates_before_shuffle(docs, drop):
    deduplicated_df = drop(docs)
    assert deduplicated_df.count() == ROWS // 2 + 1
    downstream_plan, _ = get_physical_plan(deduplicated_df).split(", Partial")
    assert downstream_plan.count("Exchange") == 1 and "SortMergeJoin" in downstream_plan
