"""Layer jobs: stored state reloads to the same answers, reruns replace."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlake.plans import layer_jobs
from creditlake.plans.layers import build_silver, prepare_gold
from creditlake.sources.tables import loan_records


def test_saved_encoding_pipeline_encodes_identically(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = f"{scratch}/encoding"
    first = layer_jobs.encoding_pipeline(spark, root, out_dir=out)
    model = PipelineModel.load(f"{out}/model")
    silver, _ = build_silver(loan_records(spark, root))
    again = model.transform(prepare_gold(silver)).select(
        "application_id", "batch_id", vector_to_array(F.col("features")).alias("features")
    )
    a = sorted((r.application_id, r.batch_id, tuple(r.features)) for r in first.collect())
    b = sorted((r.application_id, r.batch_id, tuple(r.features)) for r in again.collect())
    assert a == b


def test_sinks_replace_and_count(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/silver_sink"
    once = layer_jobs.silver_sink(spark, root, out_dir=out).first()
    twice = layer_jobs.silver_sink(spark, root, out_dir=out).first()
    n = loan_records(spark, root).count()
    assert once.rows_written == twice.rows_written == n
    assert spark.read.parquet(out).count() == n


def test_layered_etl_keeps_every_line(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    gold = layer_jobs.layered_etl(spark, root, out_dir=f"{scratch}/layers")
    assert gold.count() == layer_jobs.csv_scan(spark, root).count()
    assert gold.where(F.size("features") != F.lit(len(gold.first().features))).count() == 0


def test_write_verify_reconciles(spark, data_dir, scratch):
    row = layer_jobs.write_verify(spark, f"{data_dir}/odd", out_dir=f"{scratch}/verify").first()
    assert row.exists and row.schema_match and row.content_match
    assert row.rows_source == row.rows_stored


def test_gold_build_and_sink_share_one_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/gold_shared"
    built = layer_jobs.gold_build(spark, root, out_dir=out).count()
    sunk = layer_jobs.gold_sink(spark, root, out_dir=out).first().rows_written
    assert built == sunk == spark.read.parquet(out).count()
    assert spark.read.parquet(f"{out}_vocabulary").count() > 0


def test_a_run_replaces_earlier_ones_for_its_batches(spark, scratch):
    from creditlake.sources.storage import latest_rows, write_run

    out = f"{scratch}/runs"
    # Made-up rows: batch 1 is hot (90 of 100 rows), batch 2 and 3 are small.
    first = spark.createDataFrame([(i, 1 if i < 90 else 2 + i % 2) for i in range(100)], "id int, batch int")
    assert spark.read.parquet(write_run(first, out)).count() == latest_rows(spark, out, "batch").count() == 100
    write_run(spark.createDataFrame([(1000, 2)], "id int, batch int"), out)
    after = {(r.batch, r.n) for r in latest_rows(spark, out, "batch").groupBy("batch").count().withColumnRenamed("count", "n").collect()}
    assert after == {(1, 90), (2, 1), (3, 5)}


def test_results_stay_readable_after_later_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = layer_jobs.gold_build(spark, root)
    layer_jobs.gold_sink(spark, root)
    layer_jobs.gold_build(spark, root)
    assert first.count() == spark.read.parquet(f"{root}/loan_records.parquet").count()


def test_columns_with_many_values_and_with_none_are_encoded(spark):
    from creditlake.operators import encoding

    rows = spark.range(10_001).selectExpr("string(id) a", "cast(null as string) b", "'x' c")
    vocab = encoding.Vocabulary.from_frame(encoding.fit_vocabulary(rows, ["a", "b", "c"]), ["a", "b", "c"])
    first = encoding.one_hot_blocks(rows.limit(1), vocab).first()
    assert (len(first.a_vec), first.b_vec, first.c_vec) == (10_001, [], [1.0])
    encoded = encoding.encoding_model(rows, vocab, numeric=[]).transform(rows.limit(1)).first()
    assert encoded.features.size == 10_002


def test_concurrent_writes_land_and_fail_loudly(spark, scratch):
    import pytest

    from creditlake.sources.storage import write_layers

    a, b = f"{scratch}/many/a", f"{scratch}/many/b"
    write_layers({a: spark.range(10), b: spark.range(3)})
    assert spark.read.parquet(a).count() == 10 and spark.read.parquet(b).count() == 3
    broken = spark.range(2).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    with pytest.raises(Exception):
        write_layers({f"{scratch}/many/c": spark.range(1), f"{scratch}/many/d": broken})


def test_stored_vocabulary_indexes_new_rows_like_the_fit(spark, data_dir, scratch):
    from creditlake.operators import encoding

    root = f"{data_dir}/odd"
    out = f"{scratch}/vocabulary"
    layer_jobs.category_vocabulary(spark, root, out_dir=out)
    vocab = encoding.Vocabulary.load(spark, out)
    records = loan_records(spark, root)
    cols = ["application_id", "batch_id", "loan_intent_index", "loan_grade_index", "cb_person_default_on_file_index"]
    again = encoding.string_index(records, vocab).select(*cols)
    fitted = layer_jobs.string_index(spark, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fitted.collect()))
