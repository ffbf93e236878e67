"""The path-to-path jobs write the promised text formats and never overwrite a finished result."""

from __future__ import annotations

import os

import pytest

from millrace.plans import graph, logs, matrix, relational, text


def lines(spark, path):
    return [r[0] for r in spark.read.text(path).collect()]


def src(data_dir, name):
    return os.path.join(data_dir, "sf0.001", f"{name}.parquet")


def test_word_count_ranking_writes_ranked_lines(spark, data_dir, scratch):
    out = os.path.join(scratch, "ranked")
    text.run_word_count_ranking(spark, src(data_dir, "text_lines"), out)
    got = lines(spark, out)
    expected = [f"{r['n']}\t{r['word']}" for r in text.word_count_ranking(spark, os.path.join(data_dir, "sf0.001")).collect()]
    assert got == expected
    with pytest.raises(Exception):
        text.run_word_count_ranking(spark, src(data_dir, "text_lines"), out)


def test_projection_writes_a_line_for_each_log_row(spark, data_dir, scratch):
    out = os.path.join(scratch, "projection")
    relational.run_log_name_ip_projection(spark, src(data_dir, "access_log"), out)
    assert sorted(lines(spark, out)) == sorted(r[0] for r in relational.log_name_ip_projection(
        spark, os.path.join(data_dir, "sf0.001")).collect())
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        relational.run_log_name_ip_projection(spark, src(data_dir, "access_log"), out)


def test_file_index_lines(spark, data_dir, scratch):
    out = os.path.join(scratch, "index")
    text.run_file_inverted_index(spark, src(data_dir, "text_lines"), out)
    index = dict(r.rsplit("\t", 1) for r in lines(spark, out) if "\t" in r)
    got = text.file_inverted_index(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(index) <= len(got)
    for r in got[:50]:
        if "\t" not in r["term"] and "\n" not in r["term"] and "\r" not in r["term"]:
            assert index[r["term"]] == ",".join(r["file_names"])


def test_matrix_jobs(spark, data_dir, scratch):
    out = os.path.join(scratch, "sum")
    matrix.run_matrix_sum(spark, src(data_dir, "matrix_cells"), out)
    assert len(lines(spark, out)) == matrix.matrix_sum(spark, os.path.join(data_dir, "sf0.001")).count()
    out = os.path.join(scratch, "product")
    matrix.run_matrix_product(spark, src(data_dir, "matrix_cells"), out)
    assert all(len(line.split("\t")) == 3 for line in lines(spark, out))


def test_pagerank_job_resumes(spark, data_dir, scratch):
    state = os.path.join(scratch, "state")
    first, second = os.path.join(scratch, "r1"), os.path.join(scratch, "r2")
    graph.run_pagerank_ranking(spark, src(data_dir, "link_lines"), first, state)
    graph.run_pagerank_ranking(spark, src(data_dir, "link_lines"), second, state)
    assert lines(spark, first) == lines(spark, second)
    values = [float(line.split("\t")[0]) for line in lines(spark, first)]
    assert values == sorted(values)


def test_ingest_is_idempotent(spark, data_dir, scratch):
    table, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    logs.run_access_log_ingest(spark, src(data_dir, "access_log"), table, quarantine)
    logs.run_access_log_ingest(spark, src(data_dir, "access_log"), table, quarantine)
    clean = spark.read.parquet(table)
    assert clean.count() == clean.select("log_id").distinct().count()
    held = spark.read.parquet(quarantine).select("log_id")
    assert clean.join(held, "log_id").count() == 0
    everything = spark.read.parquet(src(data_dir, "access_log")).select("log_id").distinct().count()
    assert clean.count() + held.distinct().count() == everything
