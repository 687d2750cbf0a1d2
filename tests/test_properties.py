"""Property tests of the line grammar.  All lines are generated."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.functions.line import PARSED_FIELDS
from logsift.operators.parse import split_malformed

# Token characters: anything but a space (and no line breaks, as in a log line).
TOKEN = st.text(
    alphabet=st.characters(blacklist_characters=' \n\r', blacklist_categories=("Cs",)), min_size=1, max_size=12
)
# Quoted content: any text where backslashes and quotes are escaped.
QUOTED = st.text(alphabet=st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=20).map(
    lambda s: s.replace("\\", "\\\\").replace('"', '\\"')
)
TIME = st.text(alphabet=st.characters(blacklist_characters=" \n\r", blacklist_categories=("Cs",)), max_size=12)
OFFSET_HEAD = st.text(alphabet=st.characters(blacklist_characters=" \n\r", blacklist_categories=("Cs",)), max_size=5)


def render(f, offset):
    return (
        f"{f['ip']} {f['identifier']} {f['email']} [{f['time']} {offset}] {f['request']} {f['url']} {f['protocol']} "
        f"{f['status_code']} {f['bytesize']} \"{f['referer']}\" \"{f['user_agent']}\" \"{f['go_agent']}\" "
        f"{f['processing_time']}"
    )


FIELDS = st.fixed_dictionaries(
    {
        **{n: TOKEN for n in ("ip", "identifier", "email", "request", "url", "protocol", "status_code", "bytesize", "processing_time")},
        "time": TIME,
        "referer": QUOTED,
        "user_agent": QUOTED,
        "go_agent": QUOTED,
    }
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FIELDS, OFFSET_HEAD), min_size=1, max_size=20))
def test_parsing_undoes_rendering(spark, cases):
    rows = [(i, "f", render(f, off + "]")) for i, (f, off) in enumerate(cases)]
    df = spark.createDataFrame(rows, "line_id long, file_path string, value string")
    good, bad = split_malformed(df)
    got = {r["line_id"]: r for r in good.collect()}
    for i, (f, _) in enumerate(cases):
        assert i in got, rows[i][2]
        for n in PARSED_FIELDS:
            assert got[i][n] == f[n], (n, rows[i][2])
    assert bad.count() == 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=80), min_size=1, max_size=30))
def test_good_and_bad_partition_any_input(spark, values):
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "line_id long, file_path string, value string")
    good, bad = split_malformed(df)
    ids = sorted([r[0] for r in good.select("line_id").collect()] + [r[0] for r in bad.select("line_id").collect()])
    assert ids == list(range(len(values)))
