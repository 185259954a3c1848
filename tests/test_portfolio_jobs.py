"""Raw CSV problems against Python's reader, the CSV path from the command line, the test over years."""

from __future__ import annotations

import csv

from creditlake.__main__ import main
from creditlake.plans import layer_jobs, portfolio_jobs
from creditlake.schema import RAW_SCHEMA
from creditlake.sources.csv_text import parse_lines, read_csv_files
from creditlake.sources.tables import intake_lines


def test_lines_without_a_problem_lose_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = {}
    for r in layer_jobs.intake_problems(spark, root).collect():
        found.setdefault((r.file_id, r.line_no), []).append((r.problem, r.column, r.value))
    lines = intake_lines(spark, root).collect()
    header = next(r.line for r in lines if r.line_no == 1).rstrip("\r")
    typed = {(r.file_id, r.line_no): r for r in parse_lines(intake_lines(spark, root), RAW_SCHEMA, keep=["file_id", "line_no"]).collect()}
    names, expected = header.split(","), {}
    for r in lines:
        text = r.line.removesuffix("\r")
        if r.line_no == 1 or text == header or not text.strip():
            continue
        fields = next(csv.reader([text]))
        own = [("short" if len(fields) < 12 else "long", None, text)] if len(fields) != 12 else []
        own += [("unusable", n, f) for n, f in zip(names, fields) if f and typed[r.file_id, r.line_no][n] is None]
        if own:
            expected[r.file_id, r.line_no] = own
    assert {k: sorted(map(str, v)) for k, v in found.items()} == {k: sorted(map(str, v)) for k, v in expected.items()}


def test_csv_files_from_the_command_line(spark, data_dir, scratch):
    lines = intake_lines(spark, f"{data_dir}/sf0.01")
    ordered = lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
    ordered.select("file_id", "line").write.partitionBy("file_id").text(f"{scratch}/csv")
    read, want = read_csv_files(spark, f"{scratch}/csv"), parse_lines(lines)
    assert read.schema == want.schema and read.count() == want.count() and read.exceptAll(want).count() == 0
    main(["results_from_csv", f"{scratch}/csv", "--out", f"{scratch}/results", "--show", "0"])
    published = {n: spark.read.parquet(f"{scratch}/results/published/{n}") for n in ("predictions", "metrics", "coefficients")}
    predictions = published["predictions"]
    right = predictions.where("label = prediction").count() / predictions.count()
    assert abs({r.metric: r.value for r in published["metrics"].collect()}["Accuracy"] - right) < 1e-9
    assert published["coefficients"].count() == len(predictions.first().features)


def test_years_are_tested_on_what_was_known(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{root}/loan_records.parquet").where("loan_status is not null").toPandas()
    got = {r.year: r for r in portfolio_jobs.backtest_by_year(spark, root).collect()}
    years = sorted(records.applied_at.dt.year.unique())
    assert sorted(got) == years[1:]
    for year in years[1:]:
        later = records[records.applied_at.dt.year == year]
        known = records[(records.applied_at.dt.year < year) & (records.received_at.dt.year < year)]
        assert (got[year].trained, got[year].tested, got[year].defaults) == (len(known), len(later), (later.loan_status == 1).sum())
        assert 0.6 < got[year].accuracy <= 1 and 0.5 < got[year].auc <= 1
