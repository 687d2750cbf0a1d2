"""Repairs of delivered logs on small rows made up for each case."""

from __future__ import annotations

import glob
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsift.functions.line import PARSED_FIELDS
from logsift.plans import repairs

HEAD = "10.0.0.1 - ann@example.org [06/Jan/2025:10:00:00 +0900] GET"
FILE = "web_log/log_01/access_2025-01-06.txt"


def _plain_readings(line):
    """Every reading with spaces in the url and quotes in the agent, by trying
    all places for the url's end and the agent's end."""
    parts = line.split(" ")
    if len(parts) < 14 or "" in parts[:6] or not parts[3].startswith("[") or not parts[4].endswith("]"):
        return
    fields = [*parts[:3], parts[3][1:], parts[5]]
    for end in range(7, len(parts)):
        url, rest = " ".join(parts[6:end]), " ".join(parts[end:])
        m = re.match(r'(-|HTTP/[^ ]+) ([0-9]{3}) ([0-9]+|-) "((?:[^"\\]|\\.)*)" "', rest, re.S)
        if not url or not m:
            continue
        for close in range(m.end(), len(rest)):
            agent, after = rest[m.end() : close], re.fullmatch(r'" "((?:[^"\\]|\\[^"])*)" (-|[0-9]+(?:\.[0-9]+)?)', rest[close:], re.S)
            if after and re.fullmatch(r"(?:[^\\]|\\.)*", agent, re.S):
                yield [*fields, url, *m.groups(), agent, *after.groups()]


def test_lines_are_recovered_as_by_trying_every_reading(spark):
    rng = random.Random(5)
    bits = ["/a", " ", "HTTP/1.0", " 200 5", ' "', '" ', '"', "\\", '\\"', "-", "x", ' "-" "', '" "-" 0.1']
    lines = [f'{HEAD} /{"".join(rng.choices(bits, k=rng.randint(0, 6)))} HTTP/1.0 200 5 "-" "A{"".join(rng.choices(bits, k=rng.randint(0, 5)))}" "-" 0.250' for _ in range(3000)]
    lines += [f'{HEAD} /a b HTTP/1.0 200 5 "-" "{"x" * 9000}{chr(92) * 9000}" y" "-" -', f'{HEAD} /cut off', "", f'{HEAD} /a HTTP/1.0 200 5 "-" "A" "-" 0.1']
    well_formed = re.compile(r'[^ ]+ [^ ]+ [^ ]+ \[[^ ]* [^ ]*\] [^ ]+ [^ ]+ [^ ]+ [^ ]+ [^ ]+ "(?:[^"\\]|\\.)*" "(?:[^"\\]|\\.)*" "(?:[^"\\]|\\.)*" [^ ]+', re.S)
    want = {}
    for i, line in enumerate(lines):
        if not well_formed.fullmatch(line) and (found := next(_plain_readings(line), None)):
            want[i] = tuple(found)
    assert len(want) > 300
    df = spark.createDataFrame([(i, FILE, v) for i, v in enumerate(lines)], "line_id long, file_path string, value string")
    aside = f"{spark.sparkContext.getCheckpointDir()}/aside"
    got = {r.line_id: tuple(r[c] for c in PARSED_FIELDS) for r in repairs.recover_lines(df, aside).collect()}
    assert got == want
    malformed = {i for i, line in enumerate(lines) if not well_formed.fullmatch(line)}
    assert {r.line_id for r in spark.read.parquet(aside).collect()} == malformed - want.keys()


def test_a_large_file_is_written_in_order_by_several_tasks(spark, tmp_path):
    rows = [(i, FILE if i % 9 else FILE.replace("06.", "07."), f'line {i}  "É ') for i in range(20_000)]
    random.Random(6).shuffle(rows)
    lines = spark.createDataFrame(rows + rows[:5000], "line_id long, file_path string, value string").withColumn("received_at", F.lit("2025-01-07").cast("timestamp_ntz"))
    kept, out = repairs.distinct_lines(lines), str(tmp_path / "text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repairs.write_daily_text(kept, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert kept.count() == 20_000 and repairs.distinct_lines(kept).exceptAll(kept).count() == 0
    for name in {f for _, f, _ in rows}:
        parts = sorted(glob.glob(f"{out}/file_path={name.replace('/', '%2F')}/part-*"))
        text = "".join(open(p, encoding="utf-8", newline="").read() for p in parts)
        assert text.split("\n")[:-1] == [v for _, f, v in sorted(rows) if f == name]
    assert len(glob.glob(f"{out}/*/part-*")) > 2 and set(os.listdir(out)) >= {"_SUCCESS"}
    with pytest.raises(Exception, match="already exists"):
        repairs.write_daily_text(kept, out)


def test_run_changes_count_copies_and_missing_values(spark, tmp_path):
    run = lambda day, written, name, *rows: [(f"web", day, written, name, ip, size) for ip, size in rows]
    rows = (
        run(1, 1, "old", ("a", 1)) + run(1, 2, "b", ("a", 1), ("a", 1), ("a", 1), (None, None), ("c", 2)) + run(1, 2, "c", ("a", 1), ("a", 1), (None, None), ("d", None))
        + run(2, 1, "only", ("a", 1)) + run(3, 1, "x", ("a", 1)) + run(3, 2, "x", ("a", 1))
    )
    curated = spark.createDataFrame(rows, "source string, log_date int, written_at int, run_id string, ip string, bytesize long")
    got = {tuple(r) for r in repairs.run_changes(curated, str(tmp_path / "changes")).collect()}
    assert got == {("web", 1, "b", "c", 3, 1, 2), ("web", 3, "x", "x", 1, 0, 0)}
    aside = spark.read.parquet(str(tmp_path / "changes"))
    assert Counter((r.ip, r.change, r.copies) for r in aside.collect()) == Counter([("a", "removed", 1), ("c", "removed", 1), ("d", "added", 1)])
