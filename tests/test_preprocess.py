"""The whole job, snapshots, exports, incremental loads and the price model."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tabprep.plans import listing_jobs as J
from tabprep.plans import model as M
from tabprep.plans import preprocess as P
from tests.compare import assert_same_rows, normalized_rows


def test_preprocess_matches_encode_stage(spark, tables, tmp_path):
    out = P.preprocess_listings(spark, tables, str(tmp_path / "run"))
    assert len(out.columns) == 36
    assert normalized_rows(out.collect()) == normalized_rows(J.encode_stage(spark, tables).collect())


def test_rerun_replaces_output(spark, small_tables, tmp_path):
    root = str(tmp_path / "run")
    first = P.preprocess_listings(spark, small_tables, root).collect()
    second = P.preprocess_listings(spark, small_tables, root).collect()
    assert normalized_rows(first) == normalized_rows(second)
    # Any reader finds just the latest rows at the paths themselves.
    assert spark.read.parquet(f"{root}/encoded").count() == len(second)
    assert spark.read.parquet(f"{root}/featured").count() == len(second)
    assert spark.read.option("header", True).csv(f"{root}/final.csv").count() == len(second)


def test_encoded_matches_reference_sql(spark, tables, duck):
    assert_same_rows(J.encode_stage(spark, tables), duck, J.ENCODED_LISTINGS_SQL)


def test_snapshot_and_partitioned_export_round_trip(spark, tables, tmp_path):
    feat = normalized_rows(J.feature_stage(spark, tables).collect())
    snap = P.stage_snapshot_job(spark, tables, str(tmp_path / "snap"))
    assert normalized_rows(snap.collect()) == feat
    part = P.partitioned_feature_export(spark, tables, str(tmp_path / "part"))
    assert part.columns == J.feature_stage(spark, tables).columns
    assert normalized_rows(part.collect()) == feat


@pytest.mark.parametrize("job, fmt", [(P.stage_snapshot_job, "parquet"), (P.partitioned_feature_export, "parquet"), (P.csv_sink, "csv")])
def test_a_second_run_replaces_the_first(spark, small_tables, odd_tables, tmp_path, job, fmt):
    """Plain readers, of the path or of the folder around it, see only the second run's rows."""
    path = str(tmp_path / "out" / "table")
    job(spark, odd_tables, path)
    again = job(spark, small_tables, path)
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"')
    assert reader.format(fmt).load(path).count() == again.count() > 0
    assert reader.option("recursiveFileLookup", True).format(fmt).load(str(tmp_path / "out")).count() == again.count()
    kept = [name for name in (tmp_path / "out").iterdir() if ".replaced-" in name.name]
    assert len(kept) == 1


def test_a_job_may_replace_the_table_it_reads(spark, tmp_path):
    from tabprep.sources.outputs import replace_table

    path = str(tmp_path / "t")
    rows = replace_table(spark.range(5).toDF("x"), path)
    assert [r.x for r in replace_table(rows.filter("x > 3"), path).collect()] == [4]


def test_csv_sink_round_trip(spark, odd_tables, tmp_path):
    back = P.csv_sink(spark, odd_tables, str(tmp_path / "csv"))
    prepared = J.prepare_stage(spark, odd_tables)
    assert back.dtypes == prepared.dtypes
    assert normalized_rows(back.collect()) == normalized_rows(prepared.collect())


def test_csv_keeps_null_empty_blank_and_quotes(spark, tmp_path):
    from tabprep.sources.csv_files import read_written_csv, write_csv

    # Made-up cells covering NULL, empty, blanks, quotes, backslashes and NaN.
    rows = [(None, 1.0), ("", float("nan")), ("  a ", 2.0), ('x "q", \\"NaN\\"', None), ("é😀" * 3000, 3.0)]
    df = spark.createDataFrame(rows, "s string, d double")
    path = str(tmp_path / "c")
    write_csv(df, path)
    assert normalized_rows(read_written_csv(spark, path, df.schema).collect()) == normalized_rows(rows)


@pytest.mark.parametrize("kind, values", [("string", [None, "", " ", "\u0000", "a\nb", None]), ("double", [None, 1.5, None])])
def test_csv_keeps_all_rows_of_one_column(spark, tmp_path, kind, values):
    from tabprep.sources.csv_files import read_written_csv, write_csv

    df = spark.createDataFrame([(v,) for v in values], f"only {kind}")
    path = str(tmp_path / "one")
    write_csv(df, path)
    assert normalized_rows(read_written_csv(spark, path, df.schema).collect()) == normalized_rows(df.collect())


def eligible_rows(spark, folder):
    batches = spark.read.parquet(f"{folder}/scrape_batches.parquet").filter("format = 'rows' AND status = 'complete'")
    rows = J.featured(spark, folder, carry=["batch_id"]).join(batches.select("batch_id"), "batch_id", "left_semi")
    return normalized_rows(rows.collect())


def test_incremental_load_once_per_batch(spark, tables, tmp_path):
    path = str(tmp_path / "inc")
    assert P.load_new_batches(spark, tables, path) and P.load_new_batches(spark, tables, path) == []
    out = P.read_featured_batches(spark, tables, path)
    assert normalized_rows(out.collect()) == eligible_rows(spark, tables)
    assert spark.read.parquet(path).count() == out.count()


def test_two_loads_at_once_add_each_batch_once(spark, small_tables, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    path = str(tmp_path / "inc")
    with ThreadPoolExecutor(3) as pool:
        added = [b for f in [pool.submit(P.load_new_batches, spark, small_tables, path) for _ in range(3)] for b in f.result()]
    assert len(added) == len(set(added)) > 0
    assert normalized_rows(P.read_featured_batches(spark, small_tables, path).collect()) == eligible_rows(spark, small_tables)


def test_price_model_beats_median(spark, tables, tmp_path):
    out = M.train_price_model(spark, tables, str(tmp_path / "m")).collect()
    assert out and all(r.predicted_price > 0 and math.isfinite(r.predicted_price) for r in out)
    enc = M.encoded_with_ids(spark, tables)
    train_prices = [r.price for r in enc.filter(F.col("id") % 5 != 0).collect()]
    base = statistics.median(train_prices)
    ok = [r for r in out if r.price > 0]
    model_err = statistics.median(abs(math.log(r.predicted_price) - math.log(r.price)) for r in ok)
    base_err = statistics.median(abs(math.log(base) - math.log(r.price)) for r in ok)
    assert model_err <= 0.75 * base_err, (model_err, base_err)


def test_command_line_runs_a_yaml_config(spark, small_tables, tmp_path):
    import yaml

    from tabprep.__main__ import main

    cfg = {
        "paths": {"raw_data": f"{small_tables}/car_listings.parquet", "processed_data": str(tmp_path / "out.csv"),
                  "interim_data": {"feature_engineering": str(tmp_path / "features"),
                                   "variable_encoding": str(tmp_path / "codes.csv")}},
        "preprocessing": {
            "useless_columns": ["creator", "source", "image_folder", "id", "title", "batch_id", "scraped_at"],
            "equipment_types": ["Airbags", "ABS", "Sièges cuir"],
            "equipment_mapping": {"airbags": "Airbags", "abs": "ABS", "sieges_cuir": "Leather_seats"},
            "column_types": {"boolean_columns": ["Airbags", "ABS", "Leather_seats"],
                             "numeric_columns": ["door_count", "price", "year"],
                             "categorical_columns": ["brand", "condition"]},
        },
    }
    path = tmp_path / "config.yaml"
    path.write_text(yaml.safe_dump(cfg, allow_unicode=True), encoding="utf-8")
    assert main(["--config", str(path), "--as-of", "2026-01-01"]) == 0
    out = spark.read.option("header", True).csv(str(tmp_path / "out.csv"))
    assert out.columns[-2:] == ["brand", "condition"] and "Leather_seats" in out.columns
    assert out.count() == spark.read.parquet(str(tmp_path / "features")).count() > 0
    assert spark.read.option("header", True).csv(str(tmp_path / "codes.csv")).columns == out.columns


def test_incremental_load_survives_a_stopped_load(spark, small_tables, tmp_path):
    from tabprep.sources.outputs import beside

    path = str(tmp_path / "inc")
    # As after a load that stopped when it had written its rows but moved none into the table.
    J.featured(spark, small_tables, carry=["batch_id"]).write.partitionBy("batch_id").parquet(beside(path, "loading"))
    # And after one that stopped when it had moved some of its batches.
    P.load_new_batches(spark, small_tables, path)
    some = sorted((tmp_path / "inc").iterdir())[0]
    some.rename(tmp_path / "not-moved-yet")
    assert P.load_new_batches(spark, small_tables, path) == [some.name]
    assert normalized_rows(P.read_featured_batches(spark, small_tables, path).collect()) == eligible_rows(spark, small_tables)


def test_incremental_load_looks_up_the_file_system_once(spark, small_tables, tmp_path, monkeypatch):
    lookups = []
    monkeypatch.setattr(P, "renamer", lambda *args, found=P.renamer: lookups.append(args) or found(*args))
    assert len(P.load_new_batches(spark, small_tables, str(tmp_path / "inc"))) > 1
    assert len(lookups) == 1


def test_dates_are_parsed_once(spark):
    from tabprep.functions.dates import parse_date_text

    rows = spark.createDataFrame([("05/03/2024 10:30",), ("5/3/2024 10:30",), (None,)], "t string").repartition(1)
    ts = parse_date_text(F.col("t"), "dd/MM/yyyy HH:mm")
    years = rows.select(F.year(ts).alias("y"), F.month(ts).alias("m"))
    assert sorted(map(str, (r.y for r in years.collect()))) == ["2024", "None", "None"]
    # A condition around the parser would keep Spark from sharing its result.
    assert "THEN year(" not in years._jdf.queryExecution().executedPlan().toString()


def test_run_tests_each_text_for_missing_values_once(spark, tmp_path, monkeypatch):
    from tabprep.config import PipelineConfig
    from tabprep.plans import stages

    # Made up for the test: markers of missing values, NULLs, empty texts, NaN and a row that comes twice.
    raw = spark.createDataFrame([
        (1, "Dacia", "12 000", 9.0), (2, "Dacia", "12 000", 9.0), (3, '\\"NaN\\"', "5", 1.0), (4, "NaN", "5", 1.0), (5, "", "", 0.0),
        (6, None, "5", 1.0), (7, "Seat", 'x \\"nan\\"', 1.0), (8, "Seat", "NaN km", math.nan), (9, "Seat", "NaN km", None),
        (10, "Seat", "NaN km", -1.0)], "id int, brand string, mileage string, price double")
    cfg = PipelineConfig(categorical_columns=("brand",), missing_pattern=r'(?i:\\"nan\\")|\ANaN\z').with_as_of("2026-01-01")
    written, write = [], P.replace_table
    monkeypatch.setattr(P, "replace_table", lambda df, *args, **options: written.append(df) or write(df, *args, **options))
    assert P.run_pipeline(spark, raw, cfg, str(tmp_path / "out")).count() == 4
    features = stages.feature_stage(stages.prepare_stage(raw, cfg), cfg)
    assert normalized_rows(written[0].collect()) == normalized_rows(features.collect())
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(brand") == 1


def test_encoded_matches_reference_sql_on_odd_rows(spark, odd_tables, odd_duck):
    assert_same_rows(J.encode_stage(spark, odd_tables), odd_duck, J.ENCODED_LISTINGS_SQL)


def test_restart_reuses_the_featured_snapshot(spark, small_tables, tmp_path):
    from tabprep.plans import stages
    from tabprep.sources.outputs import replace_table
    from tabprep.tables import raw_listings

    cfg, raw, paths = J.config_for(spark, small_tables), raw_listings(spark, small_tables), P.OutputPaths.below(str(tmp_path))
    features = stages.feature_stage(stages.prepare_stage(raw, cfg), cfg)
    expected = normalized_rows(J.encode_stage(spark, small_tables).collect())
    # A snapshot that another input or a stopped writer left there is not used.
    features.limit(3).write.parquet(paths.featured)
    assert normalized_rows(P.run_pipeline(spark, raw, cfg, paths).collect()) == expected
    # A finished one is: this one lacks rows on purpose, to tell it from a new one.
    replace_table(features.limit(7), paths.featured, run=P.run_key(raw, cfg))
    assert P.run_pipeline(spark, raw, cfg, paths).count() == 7
    assert normalized_rows(P.run_pipeline(spark, raw, cfg, paths, resume=False).collect()) == expected


def test_replaced_input_is_read_again(spark, tmp_path):
    from tabprep.config import default_config
    from tabprep.plans.preprocess import run_key

    source, config = str(tmp_path / "in.parquet"), default_config("2025-01-01")
    spark.range(3).coalesce(1).write.parquet(source)
    first = run_key(spark.read.parquet(source), config)
    assert run_key(spark.read.parquet(source), config) == first
    spark.range(9).coalesce(1).write.mode("overwrite").parquet(source)
    assert run_key(spark.read.parquet(source), config) != first
