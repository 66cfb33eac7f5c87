"""Tests for the jobs' storage footprint, shuffles and per-task data volume. All records are synthetic."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    FEBRUARY,
    JANUARY,
    get_file_mtimes,
    record,
    collect_sorted_rows,
    write_input_tables,
)
from yearbook import session
from yearbook.operators import dimensions, skew
from yearbook.operators.checks import QualityError
from yearbook.plans import archive, bronze, gates, gold, refresh, silver, star_load
from yearbook.queries import named_queries, rules, tables
from yearbook.queries.tables import Tables
from yearbook.schemas import RECORD_FIELDS, to_ddl
from yearbook.sources import parquet, raw

QUERIES = named_queries()
YEARS = range(1990, 2025)


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory) -> str:
    """Write two ingestion runs, each with the full time series for 60 countries, and return the directory."""
    records = [
        record(f"C{country}", code, str(year), float(country + year), ingested_at)
        for ingested_at in (JANUARY, FEBRUARY)
        for code in ("LIFE", "POP")
        for country in range(60)
        for year in YEARS
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("series"), {"bronze_records": records}
    )


@pytest.fixture
def records(spark, series_dir):
    return Tables(spark, series_dir)["bronze_records"]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_raw_input_files(df) -> list[Path]:
    return [
        Path(unquote(file.removeprefix("file://")))
        for file in df.inputFiles()
        if "run_date=" in file
    ]


@pytest.mark.parametrize(
    "name",
    [
        "archive_raw_snapshots",
        "union_snapshots",
        "write_raw_snapshots",
    ],
)
def test_raw_files_use_under_20_bytes_per_record(spark, series_dir, records, name):
    raw_df = QUERIES[name](spark, series_dir)
    assert raw_df.count() == records.count()
    assert (
        0
        < sum(file.stat().st_size for file in get_raw_input_files(raw_df))
        < 20 * records.count()
    )


@pytest.fixture
def written(spark, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans, writer_cls = {}, type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def spy_parquet(self, path, *args, **kwargs):
        plans[path] = get_executed_plan(self._df)
        return original_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    return plans


def test_archives_partitions_to_one_file_without_shuffle(spark, lake, records, written):
    bronze.write_raw_records(records, lake.bronze)
    assert (
        archive.archive_snapshots(spark, lake.bronze, lake.archive, date(2026, 1, 1))
        == 4
    )
    (plan,) = (plan for path, plan in written.items() if "/lines/" in path)
    assert "Exchange" not in plan and len(get_file_mtimes(f"{lake.archive}/lines")) == 1


def find_first_aggregate_or_sort(plan: str) -> str:
    """Return the first HashAggregate or Sort operator applied to the scanned records."""
    return re.findall(r"HashAggregate|Sort", plan.split("FileScan")[0])[-1]


def test_finds_latest_run_per_partition_without_sorting_records(lake, records, written):
    bronze.write_raw_records(records, lake.bronze)
    assert [find_first_aggregate_or_sort(plan) for plan in written.values()] == [
        "HashAggregate"
    ]


def test_refresh_keeping_duplicates_writes_silver_without_shuffle(
    spark, lake, records, written
):
    refresh.refresh_with_quarantine(records, lake, keep_repeats=True)
    (plan,) = (plan for path, plan in written.items() if silver.SILVER_RELEASES in path)
    assert (
        "Exchange" not in plan
        and spark.table(lake.table("silver")).count() == records.count()
    )


def test_star_schema_is_validated_before_clustering_and_zstd_compressed(
    lake, records, monkeypatch
):
    validated_stars = []
    original_suite = gates.gold_suite
    monkeypatch.setattr(
        gates,
        "gold_suite",
        lambda star, **kwargs: validated_stars.append(star)
        or original_suite(star, **kwargs),
    )
    refresh.refresh_star(records, lake)
    assert "Exchange hashpartitioning" not in get_executed_plan(validated_stars[0].fact)
    footers = [
        pq.ParquetFile(file).metadata
        for file in get_file_mtimes(f"{lake.gold}/{gold.GOLD_NAMES.fact}")
    ]
    assert sum(footer.num_rows for footer in footers) == records.count() / 2
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_skewed_group_is_preaggregated_before_repartitioning(spark):
    def get_max_id_per_key(df):
        reducer_inputs.append(df)
        return df.groupBy("group", "key").agg(F.max("id").alias("id"))

    reducer_inputs = []
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) `group`", "id % 7 key", "id"
    )
    reduced_df = skew.reduce_by_group(skewed_df, ["group"], get_max_id_per_key)
    assert reducer_inputs[-1].where("`group` IS NULL").count() == 7
    assert collect_sorted_rows(reduced_df) == collect_sorted_rows(
        get_max_id_per_key(skewed_df)
    )


def test_load_shuffles_fact_ids_only_to_confirm_duplicates(
    spark, lake, records, monkeypatch
):
    published = lake.published(spark)
    checked_keys = []
    original_check_unique = star_load.check_unique
    published.publish(records)
    monkeypatch.setattr(
        star_load,
        "check_unique",
        lambda *key, **kwargs: checked_keys.append(key)
        or original_check_unique(*key, **kwargs),
    )
    star = published.read()
    star_load._validate_star(star)
    assert ("fact_id",) not in checked_keys
    with pytest.raises(QualityError, match="fact_observation.key_unique"):
        star_load._validate_star(
            star._replace(fact=star.fact.withColumn("fact_id", F.lit("repeated")))
        )


def test_load_merges_only_observations_that_may_match_existing_facts(
    spark, lake, records, monkeypatch
):
    published = lake.published(spark)
    merge_input_counts = []
    original_reduce = star_load.reduce_by_group
    published.publish(
        records.where(
            (F.col("indicator.id") == "LIFE") & (F.col("_ingested_at") == JANUARY)
        )
    )
    existing_ids = {fact.fact_id for fact in published.read().fact.collect()}
    monkeypatch.setattr(
        star_load,
        "reduce_by_group",
        lambda df, *args: merge_input_counts.append(df.count())
        or original_reduce(df, *args),
    )
    assert star_load.load_star(published, records, lake.quarantine)
    facts = gold.flatten_star(published.read()).collect()
    assert merge_input_counts == [2 * len(existing_ids)]
    assert {
        fact.fact_id for fact in facts if fact.indicator_code == "LIFE"
    } == existing_ids
    assert len({fact.fact_id for fact in facts}) == len(facts) == 2 * len(existing_ids)
    assert {
        (fact["_ingested_at"], fact.value - fact.year - int(fact.country_code[1:]))
        for fact in facts
    } == {(FEBRUARY, 0)}


def test_publish_shuffles_records_once_by_series_key(spark, lake, records, written):
    lake.published(spark).publish(records)
    (plan,) = (plan for path, plan in written.items() if "/work-" in path)
    assert plan.count("Exchange") == 1
    assert re.search(r"hashpartitioning\(country_id#\d+, indicator_id#\d+, \d+\)", plan)


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a new SparkSession configured with the cluster defaults."""
    monkeypatch.setattr(session, "is_local", lambda _: False)
    return session.apply_defaults(spark.newSession())


def test_cluster_session_lists_and_scans_many_directories_in_few_tasks(
    cluster, tmp_path
):
    sc = cluster.sparkContext
    num_dirs = 12 * max(sc.defaultParallelism, 8)
    for i in range(num_dirs):
        (tmp_path / "2025-01-06" / f"I{i}").mkdir(parents=True)
        (tmp_path / "2025-01-06" / f"I{i}" / "data.json").write_text("{}")
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        assert raw.scan_raw_text(cluster, str(tmp_path)).count() == num_dirs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        <= num_dirs / 2
    )


def test_ingest_writes_one_file_per_small_snapshot(spark, awkward_dir):
    files = get_raw_input_files(QUERIES["bronze_ingest"](spark, awkward_dir))
    assert files and all(list(file.parent.iterdir()) == [file] for file in files)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_suite",
        "check_columns",
    ],
)
def test_schema_inference_uses_small_file_settings(
    spark, awkward_dir, monkeypatch, name
):
    sessions = []
    monkeypatch.setattr(
        rules,
        "scan_raw_json",
        lambda *args: sessions.append(args[0]) or raw.scan_raw_json(*args),
    )
    QUERIES[name](spark, awkward_dir)
    (inference_session,) = sessions
    assert {
        key: inference_session.conf.get(key) for key in session.LOCAL_DEFAULTS
    } == session.LOCAL_DEFAULTS


@pytest.mark.parametrize(
    "name",
    [
        "revision_history",
        "snapshot_changes",
        "observations_as_of",
        "approx_value_quantiles",
        "fill_series_gaps",
    ],
)
def test_partition_count_scales_with_record_count(spark, series_dir, monkeypatch, name):
    expected = collect_sorted_rows(QUERIES[name](spark, series_dir))
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    result_df = QUERIES[name](spark, series_dir)
    scan_stage = re.split(r"FileScan[^\n]*bronze_rec", get_executed_plan(result_df))[
        0
    ].rsplit("Exchange", 1)[1]
    repartition_match = re.match(
        r" hashpartitioning\(\w+#\d+, \w+#\d+, (\d+)\), REPARTITION_BY_NUM", scan_stage
    )
    assert (
        repartition_match
        and int(repartition_match[1]) > 40
        and not re.search("Aggregate|Sort", scan_stage)
    )
    assert collect_sorted_rows(result_df) == expected


def test_restored_raw_directories_contain_only_gzip_files(spark, awkward_dir):
    files = get_raw_input_files(QUERIES["scan_raw_json"](spark, awkward_dir))
    assert files and {
        sibling.suffix for file in files for sibling in file.parent.iterdir()
    } == {".gz"}


def test_refresh_finds_latest_names_without_sorting_observations(
    lake, records, monkeypatch
):
    plans = []
    original_newest_members = dimensions.newest_members

    def spy_newest_members(*args):
        members_df = original_newest_members(*args)
        plans.append(get_executed_plan(members_df))
        return members_df

    monkeypatch.setattr(dimensions, "newest_members", spy_newest_members)
    refresh.refresh_with_quarantine(records, lake)
    assert plans and {find_first_aggregate_or_sort(plan) for plan in plans} == {
        "HashAggregate"
    }


@pytest.mark.parametrize(
    "name",
    [
        "country_name_history",
        "dimension_drift",
        "enrich_country_dimension",
        "merge_country_dimension",
    ],
)
def test_names_are_deduplicated_before_any_sort(
    spark, series_dir, monkeypatch, written, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, *args: plans.append(get_executed_plan(df))
        or original_checkpoint(df, *args),
    )
    plans.append(get_executed_plan(QUERIES[name](spark, series_dir)))
    # Extract the operators above each raw record scan in the plan tree.
    fragments_above_scans = [
        fragment.rsplit("FileScan", 1)[-1]
        for plan in (*plans, *written.values())
        for fragment in re.split(r"FileScan parquet \[[^\]]*country#", plan)[:-1]
    ]
    assert fragments_above_scans and {
        find_first_aggregate_or_sort(fragment) for fragment in fragments_above_scans
    } == {"HashAggregate"}


def test_correlations_repartition_input_before_aggregating_or_sorting(
    spark, series_dir, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, *args: plans.append(get_executed_plan(df))
        or original_checkpoint(df, *args),
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    (pair,) = QUERIES["indicator_correlations"](spark, series_dir).collect()
    assert (pair.pairs, pair.correlation) == (60 * len(YEARS), pytest.approx(1))
    assert not re.search("Aggregate|Sort", plans[0].rsplit("Exchange", 1)[1])


@pytest.fixture
def ran(spark):
    """Return a function that lists the final plans of this test's writes that contain a given substring."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def list_executions() -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    def find_write_plans(substring: str) -> list[str]:
        plans = (
            execution.physicalPlanDescription()
            for execution in list_executions()
            if execution.executionId() > baseline_id
        )
        return [
            plan.split("== Initial Plan ==")[0]
            for plan in plans
            if "WriteFiles" in plan and substring in plan
        ]

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    return find_write_plans


def test_writes_snapshot_history_without_sorting(spark, series_dir, records, ran):
    assert QUERIES["union_snapshots"](spark, series_dir).count() == records.count()
    (plan,) = ran("compression=gzip")
    assert "Exchange" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_writes_more_partitions_than_open_file_limit(
    spark, lake, configure, monkeypatch
):
    monkeypatch.setattr(parquet, "_OPEN_FILES", 2)
    configure("spark.sql.shuffle.partitions", 1)
    lines_df = spark.range(70).selectExpr(
        "DATE'2025-01-06' run_date", "string(id % 7) indicator_code", "string(id) line"
    )
    raw.write_raw_snapshot(lines_df, lake.bronze)
    raw_df = raw.scan_snapshots(spark, lake.bronze)
    assert (
        collect_sorted_rows(raw_df.drop("file")) == collect_sorted_rows(lines_df)
        and len(raw_df.inputFiles()) == 7
    )


def test_facts_are_shuffled_once_regardless_of_country_dimension_size(spark, records):
    observations_df = silver.clean_observations(records)
    star = gold.build_star(observations_df)
    # The merge hint simulates a dimension that is too large to broadcast.
    fact_df = gold.build_fact(
        observations_df, star.countries.hint("merge"), star.indicators, star.years
    )
    assert (
        get_executed_plan(fact_df)
        .split("FileScan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )
    assert collect_sorted_rows(fact_df.drop("fact_id")) == collect_sorted_rows(
        gold.with_surrogate_keys(observations_df, *star.dimensions.values())
    )


def test_publish_and_adopt_write_zstd_compressed_facts(spark, lake, records):
    published = lake.published(spark)
    published.publish(records)
    published.adopt(published.read())
    files = [
        file
        for file in get_file_mtimes(lake.gold)
        if file.parent.name == gold.GOLD_NAMES.fact
    ]
    nonempty_footers = [
        footer
        for footer in (pq.ParquetFile(file).metadata for file in files)
        if footer.num_rows
    ]
    assert sum(footer.num_rows for footer in nonempty_footers) == records.count()
    assert {
        footer.row_group(0).column(0).compression for footer in nonempty_footers
    } == {"ZSTD"}


@pytest.fixture(scope="module")
def snapshots_dir(tmp_path_factory) -> str:
    """Write 100 single-line snapshots for one run date and return the directory. The last has an extra field."""
    texts = [
        *(f'{{"date":"{1900 + i}"}}' for i in range(99)),
        '{"date":"2020","note":1}',
    ]
    lines = [
        {
            "run_date": date(2025, 1, 6),
            "indicator_code": f"I{i}",
            "line_number": 1,
            "line": text,
        }
        for i, text in enumerate(texts)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("snapshots"), {"bronze_lines": lines}
    )


def test_small_snapshots_are_scanned_from_compacted_files(spark, snapshots_dir):
    compacted_df = QUERIES["scan_raw_json"](spark, snapshots_dir)
    uncompacted_df = raw.scan_raw_json(
        spark, Tables(spark, snapshots_dir).raw_folders(), to_ddl(RECORD_FIELDS)
    )
    assert (
        len(compacted_df.inputFiles())
        <= tables.FILE_GROUPS_PER_DAY
        < len(uncompacted_df.inputFiles())
    )
    assert compacted_df.count() == 100 and collect_sorted_rows(
        compacted_df
    ) == collect_sorted_rows(uncompacted_df)


@pytest.mark.parametrize("name", ["bronze_suite", "check_columns"])
def test_schema_inference_reads_all_snapshots_from_compacted_files(
    spark, snapshots_dir, monkeypatch, name
):
    scans = []
    monkeypatch.setattr(
        rules,
        "scan_raw_json",
        lambda *args: scans.append(raw.scan_raw_json(*args)) or scans[-1],
    )
    QUERIES[name](spark, snapshots_dir)
    (inferred_df,) = scans
    assert len(inferred_df.inputFiles()) <= tables.FILE_GROUPS_PER_DAY
    assert inferred_df.columns == ["date", "note"] and inferred_df.count() == 100


def test_correlation_partition_count_scales_with_row_count(
    spark, series_dir, monkeypatch, written
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    (pair,) = QUERIES["indicator_correlations"](spark, series_dir).collect()
    assert (pair.pairs, pair.correlation) == (60 * len(YEARS), pytest.approx(1))
    (plan,) = (plan for plan in written.values() if "FlatMapGroupsInPandas" in plan)
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) > 40
