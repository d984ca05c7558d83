"""Line cleaning and split-record repair, checked against a plain sequential
cleaner that reads each file line by line."""

import json
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from escrutinio.functions.text import WHITESPACE
from escrutinio.operators import tally
from escrutinio.plans import votefiles
from escrutinio.session import shared_folder
from escrutinio.sinks import versions
from escrutinio.sinks.versions import publish_parts
from escrutinio.sources.tables import read_table


def sequential_clean(lines, max_buffer_lines=1000, on_failure="skip_line"):
    """Brute force: (records, blanks, parse_failures) of one file's lines."""
    records, blanks, failures = [], 0, 0
    i = 0
    while i < len(lines):
        no, text = lines[i]
        if not text.strip(WHITESPACE):
            blanks += 1
            i += 1
            continue
        try:
            records.append((no, no, json.loads(text)))
            i += 1
            continue
        except ValueError:
            pass
        end = min(len(lines), i + max_buffer_lines)
        done = False
        for j in range(i + 1, end):
            candidate = "\n".join(t for _, t in lines[i : j + 1])
            try:
                records.append((no, lines[j][0], json.loads(candidate)))
            except ValueError:
                continue
            i = j + 1
            done = True
            break
        if not done:
            failures += 1
            i = end if on_failure == "discard_buffer" else i + 1
    return records, blanks, failures


def lines_frame(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file", "line_no", "line"]))


def brute_force(pdf, **kw):
    expected, stats = {}, {}
    for file, group in pdf.groupby("file"):
        group = group.drop_duplicates(["line_no"]).sort_values("line_no")
        recs, blanks, fails = sequential_clean(list(zip(group.line_no, group.line)), **kw)
        for first, last, value in recs:
            expected[(file, first)] = (last, value)
        stats[file] = (blanks, fails, len(recs))
    return expected, stats


# Made-up lines for the test: split objects, a cut object, junk, blanks,
# NaN, trailing text, and an inner line that parses alone.
ODD_LINES = [
    ("a", 1, '{"x": 1}'),
    ("a", 2, "   "),
    ("a", 3, '{"x":'),
    ("a", 4, "2"),
    ("a", 5, "}"),
    ("a", 6, '{"y": "cut'),
    ("a", 7, '{"z": 3}'),
    ("a", 8, "junk"),
    ("a", 9, "NaN"),
    ("a", 10, '{"w": 1} trailing'),
    ("a", 11, "[1,"),
    ("a", 12, ""),
    ("a", 13, "2]"),
    ("a", 14, '"texto con ñ"'),
    ("b", 1, "{"),
    ("b", 2, '  "k": "v",'),
    ("b", 3, '  "n": null'),
    ("b", 4, "}"),
    ("b", 5, "{"),
    ("c", 1, " \t"),
    ("c", 2, '{"a": 1, "a": 2}'),
]


def py_vote(record):
    """Department, party and votes of one record, by the tally rules."""
    if not isinstance(record, dict):
        return None
    name = record.get("nombre_departamento")
    name = name.strip(WHITESPACE) if isinstance(name, str) else ("DESCONOCIDO" if name is None else json.dumps(name))
    party = record.get("nagrupacion_politica")
    if not party or (isinstance(party, (int, float)) and not isinstance(party, bool) and party == 0):
        desc = record.get("descripcion")
        party = desc.strip(WHITESPACE) if isinstance(desc, str) else ("VOTOS BLANCOS/NULOS" if desc is None else json.dumps(desc))
    elif not isinstance(party, str):
        party = "true" if party is True else json.dumps(party)
    votes = record.get("nvotos")
    if isinstance(votes, bool):
        votes = int(votes)
    elif isinstance(votes, float):
        votes = int(votes) if votes == votes and abs(votes) != float("inf") else 0
    elif isinstance(votes, str):
        text = votes.strip(WHITESPACE)
        votes = int(text) if text and (text.lstrip("+-").isascii() and text.lstrip("+-").isdigit()) and text.count("+") + text.count("-") <= 1 and text[0] in "+-0123456789" else 0
    elif not isinstance(votes, int):
        votes = 0
    return name, party, votes


def test_non_finite_votes_keep_the_record(spark):
    from escrutinio.operators import tally

    # Made-up vote records for the test: non-finite counts Python's json accepts.
    rows = [
        ("f", 1, '{"nombre_departamento": " LIMA ", "nvotos": NaN, "nagrupacion_politica": 3}'),
        ("f", 2, '{"nombre_departamento": "LIMA", "nvotos": -Infinity, "descripcion": "texto, NaN, fin"}'),
    ]
    df = spark.createDataFrame(rows, "file string, line_no long, record string")
    got = {r.line_no: (r.nombre_departamento, r.partido, r.votos) for r in tally.normalize_records(df).collect()}
    assert got == {1: ("LIMA", "3", 0), 2: ("LIMA", "texto, NaN, fin", 0)}


VOTES = "worker string, file string, first_line_no bigint, record string"


def test_one_worker_is_replaced_even_by_nothing(spark, tmp_path):
    target = str(tmp_path / "votes")
    votes = spark.createDataFrame([("a", "a/f", 1, "{}"), ("b=c", "b/f", 1, "{}")], VOTES)
    publish_parts(votes, target, "worker")
    publish_parts(votes.filter("false"), target, "worker", ["b=c"])
    assert [r.worker for r in votefiles.published_votes(spark, target).collect()] == ["a"]
    publish_parts(votes, target, "worker", ["b=c"])
    assert sorted(r.worker for r in votefiles.published_votes(spark, target).collect()) == ["a", "b=c"]
    publish_parts(votes.filter("worker = 'a'"), target, "worker")  # the whole set: the other worker has nothing left
    assert [r.worker for r in votefiles.published_votes(spark, target).collect()] == ["a"]


def test_parts_are_listed_without_reading_their_text_again(spark, tmp_path, monkeypatch):
    # Made-up votes for the test; the second has no worker.
    votes = spark.createDataFrame([("a", "a/f", 1, "1"), ("", "/", 1, "2")], VOTES)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "read_load", None)
        publish_parts(votes, str(tmp_path / "votes"), "worker")
    found = votefiles.published_votes(spark, str(tmp_path / "votes")).collect()
    assert {(r.worker, r.record) for r in found} == {("a", "1"), (None, "2")}


def test_publishing_twice_writes_the_repaired_records_once_before(spark, tmp_path):
    # Made-up lines for the test.
    lines_frame(spark, ODD_LINES).write.parquet(str(tmp_path / "vote_lines.parquet"))
    shared = Path(shared_folder(spark))
    before = set(shared.iterdir())
    votefiles.publish_shard(spark, str(tmp_path), str(tmp_path / "target"))
    assert [place.name.rsplit("-", 1)[0] for place in set(shared.iterdir()) - before] == ["lineas_reparadas"]


def test_a_load_that_stops_halfway_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "votes")
    publish_parts(spark.createDataFrame([("a", "a/f", 1, "old")], VOTES), target, "worker")
    breaks = spark.createDataFrame([("a", "a/f", 1, "new"), ("a", "a/f", 2, "x")], VOTES).repartition(2, "first_line_no")
    breaks = breaks.withColumn("record", F.when(F.col("record") == "x", F.raise_error(F.lit("stopped"))).otherwise(F.col("record")))
    with pytest.raises(Exception, match="stopped"):
        publish_parts(breaks, target, "worker")
    assert [r.record for r in votefiles.published_votes(spark, target).collect()] == ["old"]


def test_a_second_run_takes_the_place_of_the_first(spark, tmp_path):
    """Vote lines made up for the test."""
    line = '{"nombre_departamento": "L", "nagrupacion_politica": "%s", "nvotos": 1}'
    first = [("a/v.jsonl", 1, line % "P"), ("b/v.jsonl", 1, line % "Q")]
    for folder, rows in (("one", first), ("two", [("a/v.jsonl", 1, line % "R")])):
        spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(str(tmp_path / folder / "vote_lines.parquet"))
    output = str(tmp_path / "out")
    for folder in ("one", "two"):
        votefiles.clean_and_tally(spark, str(tmp_path / folder), output)
        votefiles.consolidate_votes(spark, str(tmp_path / folder), f"{output}/set")
    assert [r.line for r in votefiles.published_tally(spark, output).collect()] == ["L\tR\t1"]
    for target in (f"{output}/votos_consolidados", f"{output}/set"):
        assert [r.worker for r in votefiles.published_votes(spark, target).collect()] == ["a"]
