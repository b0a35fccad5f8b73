"""Hand-built inputs for each documented decision: log grammars, ranges, rules and plans."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from opslake.functions import access_logs as AL
from opslake.functions import audits as AU
from opslake.functions import inventory as INV
from opslake.operators import access_logs as logs
from opslake.operators import cells
from opslake.operators import http_requests as req
from opslake.operators import inventory as inv
from opslake.operators import metrics
from opslake.operators.audits import security_group_rules, unmonitored_instances

UTC = dt.timezone.utc

# Made-up load-balancer log lines for the test (odd cases on purpose).
LB_LINES = [
    '2024-01-05T01:02:03.000004Z lb1 192.0.2.1:4001 10.0.0.1:80 0.001 0.02 0.001 200 200 0 57 '
    '"GET https://shop.example.com:443//a/b/c?x=1 HTTP/1.1" "Mozilla/5.0 (X11)" ECDHE-RSA-AES128-SHA TLSv1.2',
    '2024-01-05T01:02:04.000000Z lb1 192.0.2.2:4002 - -1 -1 -1 503 - 0 0 '
    '"GET http://my_host:80 HTTP/1.1" "pingdom.com_bot" - -',
    '2024-01-05T01:02:05.000000Z lb1 192.0.2.3:4003 10.0.0.1:80 0.001 0.001 0.001 - - 82 305 "- - - " "-" - -',
    'yesterday lb1 192.0.2.4:4004 10.0.0.1:80 0.001 0.02 0.001 200 200 0 57 '
    '"GET http://example.com:80/ HTTP/1.1" "curl/8" - -',
    'not a log line',
    '2024-01-05T01:02:06.1Z lb1 192.0.2.5:4005 10.0.0.1:80 0.001 0.02 0.001 200 200 0 57 '
    '"GET http://[2001:db8::1]:8080/café?q=é HTTP/1.1" "ZmEu " - -',
    '2024-01-05T01:02:07.000000Z lb1 192.0.2.6:4006 10.0.0.1:80 0.001 0.02 0.001 200 200 0 57 '
    '"GET HTTP://Host.Example:80/docs/%zz HTTP/1.1" "ZMEU" - -',
]

# Made-up CDN log lines for the test.
CDN_LINES = [
    '<134>2024-01-05T01:02:03Z cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:03 +0000] '
    '"GET /v3/show/ep_1280x720_7.ts HTTP/1.1" 200 5000 "-" "Player/1.0"',
    '<134>2024-01-05T01:02:04Z cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:04 +0000] '
    '"GET /v4/show/1280x720/index.m3u8 HTTP/1.1" 304 "-" "-" "Player/1.0"',
    '<134>2024-01-05T01:02:05Z cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:05 +0000] '
    '"GET /v3/index.m3u8 HTTP/1.1" 200 10 "-" "Player/1.0"',
    '<134>2024-01-05T01:02:06Z cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:06 +0000] '
    '"GET /v3/a/1280x720/index.m3u8 HTTP/1.1" 200 99999999999999999999 "-" "Player/1.0"',
]


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_lb_grammar_and_url_rules(spark):
    rows = {r.line_no: r for r in logs.parse_lb_lines(_lines(spark, LB_LINES)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 7]
    one = rows[1]
    assert (one.domain, one.scheme, one.uri, one.source_ip) == ("shop.example.com", "https", "//a/b/c?x=1", "192.0.2.1")
    assert (one.year, one.month, one.day, one.hour) == (2024, 1, 5, 1)
    assert (rows[2].domain, rows[2].uri, rows[2].backend_status) == ("my_host", "/", "-")
    assert (rows[3].method, rows[3].uri, rows[3].domain, rows[3].scheme) == ("-", "-", "", "")
    assert rows[4].year is None and rows[4].domain == "example.com"
    assert (rows[6].domain, rows[6].uri, rows[6].year) == ("2001:db8::1", "/caf%C3%A9?q=é", 2024)
    assert (rows[7].domain, rows[7].scheme, rows[7].uri) == ("", "", "")
    rejected = {r.line_no: r.reason for r in logs.lb_rejected_lines(_lines(spark, LB_LINES)).collect()}
    assert rejected == {4: "timestamp", 5: "grammar"}


def test_lb_report_keys(spark):
    parsed = logs.parse_lb_lines(_lines(spark, LB_LINES))
    keys = parsed.where("line_no = 1").select(
        AL.root_uri(F.col("uri")), AL.short_uri(F.col("uri")), AL.raw_uri(F.col("uri")),
        AL.short_agent(F.col("user_agent")), AL.date_label(F.col("year"), F.col("month"), F.col("day"))).first()
    assert tuple(keys) == ("/a", "/a/b", "//a/b/c", "Mozilla/5.0", "2024-1-5")
    humans = {r.line_no for r in logs.human(parsed).collect()}
    # 'pingdom...' and 'ZMEU' are bots; 'ZmEu ' (trailing space) is not.
    assert humans == {1, 3, 4, 6}


def test_uri_key_rules(spark):
    df = spark.createDataFrame([("///a//b/c?x",), ("",), ("/only",)], "uri string")
    got = [tuple(r) for r in df.select(AL.root_uri(F.col("uri")), AL.short_uri(F.col("uri"))).collect()]
    # One pass turns "///" into "//", so the first segment is empty.
    assert got == [("/", "//a"), ("", ""), ("/only", "/only")]


def test_cdn_grammar(spark):
    parsed = {r.line_no: r for r in logs.parse_cdn_lines(_lines(spark, CDN_LINES)).collect()}
    assert sorted(parsed) == [1, 2, 4]
    assert (parsed[1].hls_version, parsed[1].bitrate, parsed[1].bytes, parsed[1].status) == ("v3", "1280x720", 5000, "200")
    assert (parsed[2].hls_version, parsed[2].bitrate, parsed[2].bytes, parsed[2].status) == ("v4", "index", 0, "304")
    assert (parsed[4].bitrate, parsed[4].bytes) == ("index", 0)
    served = {r.line_no for r in logs.served(logs.parse_cdn_lines(_lines(spark, CDN_LINES))).collect()}
    assert served == {1, 4}


def test_size_ranges(spark):
    # Known vectors: bytes -> label.
    cases = [(512, "<1KB"), (1500, "1KB-10KB"), (10240, "10KB-100KB"), (102450, "100KB-1MB"),
             (1048577, "1MB-10MB"), (104857599, "10MB-100MB"), (104857600, "100MB-1GB"),
             (1073741855, "1GB-10GB"), (10737418245, "10GB-100GB"), (207374182400, "100GB+")]
    df = spark.createDataFrame([(n,) for n, _ in cases], "size bigint")
    assert [r[0] for r in df.select(INV.size_range(F.col("size"))).collect()] == [lab for _, lab in cases]


def test_age_ranges(spark):
    as_of = dt.datetime(2018, 3, 13, 16, 30, tzinfo=UTC)
    cases = [((2018, 2, 15, 0, 30), "<1 month"), ((2018, 1, 30, 0, 30), "1-2 month"), ((2018, 1, 5, 0, 30), "2-3 month"),
             ((2017, 11, 1, 0, 30), "3-6 month"), ((2017, 9, 10, 0, 30), "6-9 month"),
             ((2017, 6, 5, 0, 30), "9-12 month"), ((2016, 9, 15, 0, 30), "1-2 year"),
             ((2015, 4, 15, 0, 30), "2-3 year"), ((2015, 3, 13, 16, 40), "2-3 year"),
             ((2015, 3, 13, 16, 20), "3-4 year"), ((2014, 2, 15, 0, 30), "4-5 year"), ((2011, 1, 1, 0, 0), ">5 year"),
             ((2030, 1, 1, 0, 0), "<1 month")]
    micros = [INV.epoch_micros(dt.datetime(*t, tzinfo=UTC)) for t, _ in cases]
    df = spark.createDataFrame([(m,) for m in micros], "us bigint")
    assert [r[0] for r in df.select(INV.age_range(F.col("us"), as_of)).collect()] == [lab for _, lab in cases]
    # A month cut from the 31st overflows like calendar arithmetic: 31 March - 1 month is 3 March.
    assert INV.months_before(dt.datetime(2018, 3, 31, tzinfo=UTC), 1) == dt.datetime(2018, 3, 3, tzinfo=UTC)
    late = spark.createDataFrame([(INV.epoch_micros(dt.datetime(2018, 3, 1, tzinfo=UTC)),)], "us bigint")
    assert late.select(INV.age_range(F.col("us"), dt.datetime(2018, 3, 31, tzinfo=UTC))).first()[0] == "1-2 month"


def test_object_attributes_and_gib(spark):
    objects = spark.createDataFrame(
        [("b", "a/b.tar.gz", 1), ("b", "a.d/b", 2), ("b", "a/.env", 3), ("b", "top.txt", 4), ("b", "a/", 5),
         ("b", "top.txt", 4)],
        "bucket string, key string, size bigint").withColumn("last_modified", F.expr("TIMESTAMP_NTZ'2018-01-01 00:00:00'")).withColumn("storage_class", F.lit("STANDARD"))
    rows = {r.key: r for r in inv.object_attributes(inv.stored_objects(objects), dt.datetime(2018, 3, 13)).collect()}
    assert set(rows) == {"a/b.tar.gz", "a.d/b", "a/.env", "top.txt"}
    assert (rows["a/b.tar.gz"].extension, rows["a.d/b"].extension, rows["a/.env"].extension) == (".gz", "", ".env")
    assert rows["top.txt"].root == "top.txt" and rows["a/b.tar.gz"].root == "a"
    assert rows["top.txt"].month == dt.date(2018, 1, 1)
    gb = spark.createDataFrame([(33554432,)], "n bigint").select(INV.gib(F.col("n"))).first()[0]
    assert gb == 0.0312


def test_histograms_keep_empty_buckets_and_sum(spark):
    objects = spark.createDataFrame([("full", "k1", 100), ("full", "k2", 2048), ("extra", "x", 1)],
                                    "bucket string, key string, size bigint").withColumn(
        "last_modified", F.expr("TIMESTAMP_NTZ'2018-03-01 00:00:00'")).withColumn("storage_class", F.lit(None).cast("string"))
    buckets = spark.createDataFrame([("full",), ("empty",)], "bucket string")
    attributed = inv.object_attributes(inv.stored_objects(objects), dt.datetime(2018, 3, 13))
    sizes = {r.bucket: r for r in inv.size_histogram(attributed, buckets).collect()}
    assert set(sizes) == {"full", "empty", "extra"}
    assert sizes["empty"].files == 0 and sizes["empty"].total_gb == 0.0
    assert (sizes["full"].files, sizes["full"].size_lt_1kb, sizes["full"].size_1kb_10kb) == (2, 1, 1)
    ages = {r.bucket: r for r in inv.age_histogram(attributed, buckets).collect()}
    assert ages["full"].age_lt_1m == 2 and ages["empty"].files == 0


def test_density_rules(spark):
    listing = spark.createDataFrame(
        [("ns", "m1", [("d", "a"), ("d", "b")]), ("ns", "m2", []), ("ns", "m1", [("d", "a")])],
        "namespace string, metric string, dimensions array<struct<name:string,value:string>>")
    points = spark.createDataFrame(
        [("ns", "m1", "d", "a", "2026-11-30 23:00:00.1", 1.0), ("ns", "m1", "d", "a", "2026-11-30 23:00:00.9", 2.0),
         ("ns", "m1", "d", "a", "2026-11-30 23:00:01.0", None), ("ns", "m1", "d", "a", "2026-12-01 00:00:00", 1.0),
         ("ns", "zz", "d", "a", "2026-11-30 23:00:00", 1.0)],
        "namespace string, metric string, dim_name string, dim_value string, ts string, value double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    got = {(r.metric, r.dim_value): r.datapoints for r in
           metrics.density_by_dimension(listing, points, dt.datetime(2026, 12, 1)).collect()}
    assert got == {("m1", "a"): 1, ("m1", "b"): 0}
    counts = {(r.metric, r.dim_value): r.points for r in
              metrics.series_point_counts(listing, points, dt.datetime(2026, 12, 1)).collect()}
    assert counts == {("m1", "a"): 3, ("m1", "b"): 0}


def test_row_key_classes(spark):
    live = spark.createDataFrame(
        [("k/yyyymmddhh=2015123123",), ("k/yyyymmddhh=2016010100",), ("junk",), ("k/yyyymmddhh=20130101",)],
        "row_key string")
    got = {r.row_key: r["class"] for r in cells.classify_row_keys(live).collect()}
    assert got == {"k/yyyymmddhh=2015123123": "delete", "k/yyyymmddhh=2016010100": "keep", "junk": "suspect",
                   "k/yyyymmddhh=20130101": "delete"}


MUTATION = "seq bigint, row_key string, family string, qualifier string, value string, op string"


def test_cells_follow_the_order_of_mutations(spark):
    rows = [
        (20, "r1", "a", "q", "kept", "put"), (10, "r1", "a", "q", None, "delete_cell"),  # the delete came first
        (30, "r1", "b", "q", "other family", "put"),
        (40, "r2", "a", "q", "lost", "put"), (50, "r2", None, None, None, "delete_row"), (60, "r2", "a", "p", "", "put"),
        (70, "r3", "a", "q", "1", "put"), (80, "r3", "a", "q", "2", "put"), (80, "r3", "a", "q", "2", "put"),  # replayed
        (90, "r4", "a", "q", "1", "put"), (91, "r4", "b", "q", None, "delete_cell"),  # a delete of another cell
        (95, "r5", "a", "q", "1", "put"), (96, "r5", "a", "q", None, "delete_cell"),
    ]
    live = cells.live_cells(spark.createDataFrame(rows, MUTATION))
    assert sorted(map(tuple, live.select("row_key", "family", "qualifier", "value", "seq").collect())) == [
        ("r1", "a", "q", "kept", 20), ("r1", "b", "q", "other family", 30), ("r2", "a", "p", "", 60), ("r3", "a", "q", "2", 80),
        ("r4", "a", "q", "1", 90)]
    assert {r.row_key: r.cells for r in cells.scan_rows(live).collect()}["r1"] == {"a:q": "kept", "b:q": "other family"}


def test_rows_become_cells_without_empty_ones(spark):
    servers = spark.createDataFrame([("i-1", 8, None), ("i-2", None, None)], "id string, cores int, zone string")
    out = cells.rows_to_cells(servers, "id", "hw", {"cores": F.col("cores"), "zone": F.col("zone")})
    assert {(r.row_key, r.family, r.qualifier, r.value) for r in out.collect()} == {("i-1", "hw", "cores", "8")}


def _capture(text: str) -> str:
    # Made-up captured request for the test.
    return "2026-11-02T01:57:11+00:00 capture-00 httpcap[700]: " + base64.b64encode(text.encode()).decode()


def test_request_decoding(spark):
    lines = [_capture("GET /p/?a=1 HTTP/1.1\r\nCookie: a\r\nCookie: b\r\nX: v: w\r\nbad line\r\n\r\nBody: no"),
             _capture("POST /x HTTP/1.1\nHost: h\n\n{\"note\": \"GET /fake\"}"),
             _capture("GET /?a=1 HTTP/1.1\r\ncookie: c\r\n"),
             "x y", "x ab=c", "x QUJD", "x QU="]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    decoded = {r.line_no: r for r in req.decode_requests(df).collect()}
    assert decoded[1].uri == "/p?a=1" and decoded[1].headers == {"Cookie": "b", "X": "v: w"}
    assert decoded[2].uri == "" and decoded[2].headers == {"Host": "h"}
    assert decoded[3].uri == "?a=1"
    reasons = {r.line_no: r.reason for r in req.rejected_captures(df).collect()}
    assert reasons == {4: "length", 5: "base64", 7: "length"}
    plan = {r.line_no: r.url for r in req.replay_plan(req.decode_requests(df), "t:1").collect()}
    assert plan == {1: "http://t:1/p?a=1", 3: "http://t:1?a=1"}
    kept = req.select_headers(req.decode_requests(df), ["Cookie"])
    assert {r.line_no: r.headers for r in kept.collect()}[3] == {}
    marked = req.filter_requests(req.decode_with_text(df), "GET /fake")
    assert [r.line_no for r in marked.collect()] == [2]


def test_tags_and_labels(spark):
    df = spark.createDataFrame(
        [(1, []), (2, None), (3, [(None, "v")]), (4, [("foo", "Foo value"), ("bar", "Bar value"), ("foo", "again")])],
        "id int, tags array<struct<Key:string,Value:string>>")
    got = {r.id: r.m for r in df.select("id", AU.tags_to_map(F.col("tags")).alias("m")).collect()}
    assert got == {1: {}, 2: {}, 3: {}, 4: {"foo": "again", "bar": "Bar value"}}
    labels = spark.createDataFrame([({"Name": "n", "cluster": "c"}, "i-1"), ({}, "i-2")],
                                   "tags map<string,string>, id string").select(
        AU.instance_label(F.col("tags"), F.col("id"))).collect()
    assert [r[0] for r in labels] == ["Name: n (i-1)", "Instance i-2"]


def test_dns_names(spark):
    df = spark.createDataFrame([("*.a.", "a.", "TXT (16)", ['say "hi"', "x"])],
                               "owner string, zone string, rrtype string, rdata array<string>")
    r = df.select(AU.resource_name(F.col("owner"), F.col("zone"), AU.dns_type(F.col("rrtype"))),
                  AU.quoted_list(F.col("rdata"))).first()
    assert tuple(r) == ("__a_a_TXT", '"say \\"hi\\"", "x"')


def _exports(spark, docs):
    return spark.createDataFrame([(i + 1, k, "acct", d) for i, (k, d) in enumerate(docs)],
                                 "doc_id bigint, kind string, account string, doc string").withColumn(
        "fetched_at", F.current_timestamp())


def test_unmonitored_and_rules(spark):
    docs = [
        ("instance", '{"InstanceId":"i-1","Placement":{"AvailabilityZone":"z1"},"State":{"Name":"running"}}'),
        ("instance", '{"InstanceId":"i-2","Placement":{"AvailabilityZone":"z1"},"State":{"Name":"running"},'
                     '"Tags":[{"Key":"hostname","Value":"h2"}]}'),
        ("instance", '{"InstanceId":"i-3","Placement":{"AvailabilityZone":"z1"},"State":{"Name":"terminated"}}'),
        ("monitor_client", '{"name":"c1","zone":"z1","instance_id":"i-1"}'),
        ("monitor_client", '{"name":"c2","instance_id":"i-2"}'),
        ("security_group", '{"GroupId":"sg-1","GroupName":"g","IpPermissions":[{"IpProtocol":"tcp","ToPort":22,'
                           '"IpRanges":[{"CidrIp":"0.0.0.0/0"}]},{"IpProtocol":"tcp","ToPort":5432,'
                           '"IpRanges":[{"CidrIp":"10.0.0.0/8"}]}]}'),
        ("security_group", '{"GroupId":"sg-2","GroupName":"g2","IpPermissions":[{"IpProtocol":"tcp",'
                           '"IpRanges":[{"CidrIp":"0.0.0.0/0 "}]}]}'),
        ("instance", '{"InstanceId":"i-4",'),
    ]
    exports = _exports(spark, docs)
    missing = {r.instance_id: r.label for r in unmonitored_instances(exports).collect()}
    # The client of i-2 has no zone, so it lands in 'unknown' and does not cover the instance.
    assert missing == {"i-2": "hostname: h2 (i-2)"}
    rules = security_group_rules(exports).orderBy("rule_no").collect()
    assert [(r.group_id, r.rule_no, r.is_open) for r in rules] == [("sg-1", 1, True), ("sg-1", 2, False)]


def test_long_uri_is_clipped_after_encoding(spark):
    # Made-up line with a very long, partly non-ASCII path.
    path = "/" + "é" * 300
    line = ('2024-01-05T01:02:03.5Z lb1 192.0.2.1:1 10.0.0.1:80 0.1 0.1 0.1 200 200 1 1 '
            f'"GET http://h.example{path}?q=1 HTTP/1.1" "a" - -')
    uri = logs.parse_lb_lines(_lines(spark, [line])).first().uri
    assert len(uri) == 511 and uri == ("/" + "%C3%A9" * 300 + "?q=1")[:511]


def test_top_ten_ties_break_on_keys(spark):
    from opslake.operators.ranking import top_n
    counts = spark.createDataFrame([(k, 5) for k in "lkjihgfedcba"] + [(None, 5), ("z", 9)],
                                   "source_ip string, nbrcalls bigint")
    got = [r.source_ip for r in top_n(counts, "nbrcalls", ["source_ip"], 10).collect()]
    assert got == ["z", None, "a", "b", "c", "d", "e", "f", "g", "h"]


def test_long_junk_lines_parse_quickly(spark):
    import time
    # Made-up junk lines, long and full of the grammars' separators.
    head = '<134>2024-01-05T01:02:03Z cache-1 s3//video-logs[42]: 192.0.2.1 "-" "-" [05/Jan/2024:01:02:03 +0000] "GET /v3/'
    junk = [head + "a/" * 10000 + ' HTTP/1.1" 200 5 "-" "x', head + "_1x1" * 5000 + ' HTTP/1.1"',
            head + "[x] " * 5000, head + "x/1280x720/" * 2000 + ' HTTP/1.1" 200 5 "-" "' + '"' * 5000,
            ":" * 30000, " " * 30000, '"' * 30000]
    import re
    df = _lines(spark, junk)
    start = time.time()
    cdn = {r.line_no for r in logs.parse_cdn_lines(df).collect()}
    lb = logs.parse_lb_lines(df).count()
    assert time.time() - start < 60
    # Python's engine agrees with the grammar on these lines (no CR, LF or vertical tab in them).
    assert cdn == {i + 1 for i, line in enumerate(junk) if re.match(logs.CDN_LINE_GRAMMAR, line)}
    assert lb == sum(1 for line in junk if re.fullmatch(logs.LB_LINE_GRAMMAR[1:-1], line))


def test_only_one_whole_json_object_is_valid(spark):
    from opslake.sources.api_exports import parsed_json

    docs = {'{"a":1}': True, '{"a":1}\n': True, ' {"a":{"b":[1]}}': True, '{"a":1}{"b":2}': False, '{"a":1} x}': False,
            '{"a":1}}': False, '{"a":1},{"b":2}': False, '{"a":1}] {"b":2}': False, '[1]': False, "": False}
    rows = spark.createDataFrame([(d,) for d in docs], "doc string").select("doc", parsed_json(F.col("doc")).isNotNull().alias("ok"))
    assert {r.doc: r.ok for r in rows.collect()} == docs


def test_cells_of_a_hot_row_are_spread_for_the_join(spark):
    rows = [(i, "hot", "f", str(i), "v", "put") for i in range(1, 400)] + [(200, "hot", None, None, None, "delete_row")]
    table = spark.createDataFrame(rows, "seq bigint, row_key string, family string, qualifier string, value string, op string")
    live = cells.live_cells(table)
    assert live.count() == 199
    assert "_part" in live._jdf.queryExecution().optimizedPlan().toString()
