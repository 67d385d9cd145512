"""Access-log parsing, address ranges, location splits and JSON events."""

from pyspark.sql import functions as F
from martflow.operators import clicks as ck

LOG = "topic_offset bigint, arrival_time timestamp, line string"

# Made-up log lines in the short and the long form.
SAMPLE = ('visitor-77 203.0.113.9 - [17/Nov/2026:23:15:04 +0800] '
          '"POST /basket/add HTTP/2" 302 512 "https://news.example.org:8443/today" '
          '"TestBrowser/3.1 (Plan9; Terminal)"')
LONG = ('u1 10.0.0.1 - [01/Nov/2026:08:00:00 +0800] "GET /search?q=%E6%89%8B%E6%9C%BA+pro&page=2&&x HTTP/1.1" '
        '200 - "ftp:////portal.example.net" "agent \\"quoted\\"" "sid=1; a=b" "Beijing"')
RANGES = [("1.0.0.0", "1.0.255.255", "河南省郑州市", "电信"),
          ("1.1.0.0", "1.3.0.10", "上海市", " CZ88.NET "),
          ("200.0.0.0", "255.255.255.255", "北京市海淀区", "联通")]


def _log(spark, lines):
    return spark.createDataFrame([(i, None, l) for i, l in enumerate(lines)], LOG)


def test_access_log_sample(spark):
    ranges = spark.createDataFrame(RANGES, "beginIp string, endIp string, country string, area string")
    parsed = ck.parse_access_log(_log(spark, [SAMPLE, LONG, "garbage line", SAMPLE[:60]]))
    clicks = {r.uid: r for r in ck.click_records(parsed, ranges).collect()}
    s = clicks["visitor-77"]
    assert (s.ip, s.responseStatus, s.referDomain) == ("203.0.113.9", 302, "news.example.org")
    assert s.requestTime == "2026-11-17 15:15:04" and s.timestamp == 1794928504000
    assert s.province == "北京" and s.city == "北京市海淀区"
    long = clicks["u1"]
    assert long.referDomain is None and long.responseBodyBytes == "-"
    assert long.userAgent == 'agent \\"quoted\\"'
    assert ck.click_rejects(parsed).count() == 2


def test_one_pass_fields_equal_per_field_extraction(spark):
    # Made-up lines: one holds the group separator inside the agent, one
    # has an empty quoted cookie, one has a dollar sign and a backslash.
    odd = [SAMPLE.replace("Plan9", "Plan\u00019"),
           LONG.replace('"sid=1; a=b"', '""'),
           SAMPLE.replace("/basket/add", "/a$1\\b"),
           "", "u [x] \"GET / HTTP/1.1\" 200 1 \"r\" \"a\""]
    parsed = ck.parse_access_log(_log(spark, [SAMPLE, LONG] + odd))
    line = F.col("line")
    matched = line.rlike(ck.ACCESS_LOG_PATTERN)
    long = line.rlike(ck.ACCESS_LOG_LONG_PATTERN)
    want = {}
    for r in _log(spark, [SAMPLE, LONG] + odd).select(
            "topic_offset", matched.alias("m"), long.alias("l"),
            *[F.regexp_extract(line, ck.ACCESS_LOG_PATTERN, i).alias(n)
              for i, n in enumerate(ck.FIELDS, start=1)]).collect():
        fields = [r[n] if r.m else None for n in ck.FIELDS]
        if not r.l:
            fields[-2:] = [None, None]
        want[r.topic_offset] = tuple(fields)
    got = {r.topic_offset: tuple(r[n] for n in ck.FIELDS) for r in parsed.collect()}
    assert got == want
    assert got[2][ck.FIELDS.index("userAgent")] == "TestBrowser/3.1 (Plan\u00019; Terminal)"
    assert got[3][ck.FIELDS.index("cookie")] == ""
    assert got[4][ck.FIELDS.index("requestUrl")] == "/a$1\\b"


def test_request_details_and_params(spark):
    parsed = ck.parse_access_log(_log(spark, [SAMPLE, LONG]))
    details = {r.topic_offset: r for r in ck.request_details(parsed).collect()}
    assert details[0].queryString is None and details[0].cookie is None
    assert details[1].path == "/search" and details[1].cookie == "sid=1; a=b"
    assert (details[1].day, details[1].hour, details[1].monthName) == ("2026-11-01", 0, "Nov")
    params = [(r.position, r.name, r.value) for r in
              ck.query_params(ck.request_details(parsed)).orderBy("position").collect()]
    assert params == [(1, "q", "手机 pro"), (2, "page", "2"), (3, "x", "")]


def _java_split(s: str, sep: str) -> list[str]:
    """String.split semantics: trailing empty parts are dropped."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if s else [""]


def _rules(s: str):
    ps = _java_split(s, "省")
    if len(ps) >= 2:
        both = (ps[0] + "省", ps[1])
        return both + both
    click = (s.split("市")[0] if "市" in s else s, s)
    cs = _java_split(s, "市")
    cart = (cs[0] + "市", cs[1]) if len(cs) >= 2 else ((cs[0] if cs else ""), "")
    return click + cart
