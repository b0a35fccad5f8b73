"""Round trip: render made-up log lines from known fields, parse them with Spark, get the fields back."""

import datetime as dt
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from opslake.operators import access_logs as logs

_TEXT = st.text(alphabet=st.characters(blacklist_characters='"\n\r', blacklist_categories=("Cs",)), max_size=600)
_SEGMENT = st.text(alphabet="abcXYZ019-_.éü~", min_size=1, max_size=8)
_QUERY = st.text(alphabet="abc=&|%é19", max_size=12)


@st.composite
def lb_record(draw):
    when = draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)))
    digits = draw(st.integers(1, 6))
    stamp = when.strftime("%Y-%m-%dT%H:%M:%S.") + when.strftime("%f")[:digits] + "Z"
    host = draw(st.sampled_from(["shop.example.com", "API.Example.NET", "my_host", "[2001:db8::7]", "10.0.0.5"]))
    port = draw(st.sampled_from(["", ":80", ":8443"]))
    path = "".join("/" + s for s in draw(st.lists(_SEGMENT, max_size=4)))
    query = draw(st.one_of(st.none(), _QUERY))
    fragment = draw(st.one_of(st.none(), st.just("#frag")))
    scheme = draw(st.sampled_from(["http", "https", "HTTPS"]))
    url = f"{scheme}://{host}{port}{path}" + (f"?{query}" if query is not None else "") + (fragment or "")
    return {
        "stamp": stamp, "when": when, "ip": f"192.0.2.{draw(st.integers(1, 254))}",
        "lb_status": draw(st.sampled_from(["200", "404", "-", ""])), "backend_status": draw(st.sampled_from(["200", "-"])),
        "method": draw(st.sampled_from(["GET", "POST", "DELETE"])), "url": url, "agent": draw(_TEXT),
        "scheme": scheme.lower(), "host": host.strip("[]"), "path": path, "query": query,
    }


def render(r) -> str:
    return (f"{r['stamp']} lb-1 {r['ip']}:5000 10.0.0.1:80 0.001 0.002 0.003 {r['lb_status']} {r['backend_status']} "
            f"10 20 \"{r['method']} {r['url']} HTTP/1.1\" \"{r['agent']}\" ECDHE-RSA-AES128-SHA TLSv1.2")


def expected_uri(r) -> str:
    path = urllib.parse.quote(r["path"], safe="".join(chr(c) for c in range(128))) or "/"
    return (path + (f"?{r['query']}" if r["query"] is not None else ""))[:511]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lb_record(), min_size=1, max_size=40))
def test_lb_round_trip(spark, records):
    rows = [("f", i + 1, render(r)) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = {p.line_no: p for p in logs.parse_lb_lines(df).collect()}
    assert sorted(parsed) == list(range(1, len(records) + 1))
    for i, r in enumerate(records):
        p = parsed[i + 1]
        assert (p.year, p.month, p.day, p.hour) == (r["when"].year, r["when"].month, r["when"].day, r["when"].hour)
        assert (p.source_ip, p.method, p.lb_status, p.backend_status) == (r["ip"], r["method"], r["lb_status"],
                                                                          r["backend_status"])
        assert (p.domain, p.scheme) == (r["host"], r["scheme"])
        assert p.uri == expected_uri(r)
        assert p.user_agent == r["agent"][:511]


@st.composite
def cdn_record(draw):
    when = draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)))
    version = draw(st.text(alphabet="abcv0123456789_", min_size=1, max_size=6))
    rendition = draw(st.sampled_from(["1280x720", "640x360", "index", "subtitles"]))
    layout = draw(st.sampled_from(["/show/{r}/seg.ts", "/show_{r}_7.ts", "/a/b/{r}.m3u8"]))
    status = draw(st.sampled_from(["200", "206", "404", ""]))
    size = draw(st.one_of(st.integers(0, 10**12).map(str), st.just('"-"'), st.just('"---"'),
                          st.just("99999999999999999999")))
    agent = draw(st.text(alphabet=st.characters(blacklist_characters='"\n\r\x0b', blacklist_categories=("Cs",)),
                         max_size=80))
    return {"when": when, "version": version, "rendition": rendition, "path": layout.format(r=rendition),
            "status": status, "size": size, "agent": agent}


def render_cdn(r) -> str:
    stamp = r["when"].strftime("%Y-%m-%dT%H:%M:%SZ")
    return (f'<134>{stamp} cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:03 +0000] '
            f'"GET /{r["version"]}{r["path"]} HTTP/1.1" {r["status"]} {r["size"]} "-" "{r["agent"]}"')


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(cdn_record(), min_size=1, max_size=40))
def test_cdn_round_trip(spark, records):
    rows = [("f", i + 1, render_cdn(r)) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = {p.line_no: p for p in logs.parse_cdn_lines(df).collect()}
    assert sorted(parsed) == list(range(1, len(records) + 1))
    for i, r in enumerate(records):
        p = parsed[i + 1]
        size = int(r["size"]) if r["size"].isdigit() and int(r["size"]) < 2**63 else 0
        assert (p.year, p.month, p.day, p.hour) == (r["when"].year, r["when"].month, r["when"].day, r["when"].hour)
        assert (p.hls_version, p.bitrate, p.status, p.bytes, p.user_agent) == (
            r["version"], r["rendition"], r["status"], size, r["agent"])
