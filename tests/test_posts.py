"""Post parsing and filters: reference SQL on the message log, and hand-built messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from larkspur.plans import posts


SCHEMA = "msg_id BIGINT, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING"
T0 = dt.datetime(2022, 3, 1, 12, 0, 0)


def messages(spark, payloads):
    rows = [(i, 0, i, T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMA)


def post(pid, url, text="hi", name='"Ann"', extra=""):
    link = "null" if url is None else f'"{url}"'
    return (f'{{"id":{pid},"text":"{text}","user":{{"id":7,"name":{name}}},{extra}'
            f'"entities":{{"urls":[{{"expanded_url":{link}}}]}}}}')


# Made-up messages for the test: odd names, look-alike hosts, broken payloads.
ODD_MESSAGES = [
    post(1, "https://open.melodia.example/track/1", name='"Zoë \\"Z\\" 🎵 "'),
    post(2, "https://OPEN.MELODIA.EXAMPLE/track/2"),
    post(3, "https://go.example.com/r?u=open.melodia.example/track/3"),
    post(4, "https://reopen.melodia.example/track/4"),
    post(5, "https://open.melodia.example.mirror.test/track/5"),
    post(6, "https://open.melodia.example/track/6", extra='"lang":"en","lang":"fr",'),
    '{"text":"truncated',
    '{"limit":{"track":1}}',
    '{"id":9,"text":"x","entities":{"urls":[]}}',
    post(10, None),
]


def test_post_fields_never_fail(spark):
    out = {r["msg_id"]: r for r in posts.post_fields(messages(spark, ODD_MESSAGES)).collect()}
    assert out[0]["user_name"] == 'Zoë "Z" 🎵 '
    assert out[5]["is_valid"] and out[5]["post_id"] == 6
    assert not out[6]["is_valid"] and out[6]["post_id"] is None
    assert out[7]["is_valid"] and out[7]["first_url"] is None and out[7]["n_urls"] is None
    assert out[8]["n_urls"] == 0 and out[8]["first_url"] is None
    assert out[9]["n_urls"] == 1 and out[9]["first_url"] is None


def test_loose_and_strict_music_link_tests(spark):
    df = messages(spark, ODD_MESSAGES)
    loose = {r["post_id"] for r in posts.music_posts(df).collect()}
    strict = {r["post_id"]: r["host"] for r in posts.music_posts_strict(df).collect()}
    assert loose == {1, 3, 5, 6}
    assert strict == {1: "open.melodia.example", 2: "open.melodia.example",
                      6: "open.melodia.example"}


def test_quarantine_reasons(spark):
    out = {r["msg_id"]: r["reason"] for r in posts.quarantine(messages(spark, ODD_MESSAGES)).collect()}
    assert out == {6: "invalid_json", 7: "notice", 8: "no_link", 9: "no_link"}


def test_term_matching_is_whole_word_any_case(spark):
    texts = ["#Melodia now", "MELODIA", "melodiaish", "#melodiaWrapped", "über_melodia",
             "streamapi+melodia", "ümelodia"]
    df = messages(spark, [post(i, "https://x.test/a", text=t) for i, t in enumerate(texts)])
    got = {r["post_id"]: list(r["matched_terms"]) for r in posts.term_tracked_posts(df).collect()}
    assert got == {0: ["melodia"], 1: ["melodia"], 5: ["melodia", "streamapi"]}


def test_link_terms_count(spark):
    df = messages(spark, [post(1, "https://open.melodia.example/t", text="nothing")])
    got = [list(r["matched_terms"]) for r in posts.term_tracked_posts(df).collect()]
    assert got == [["melodia"]]


def test_first_deliveries_keep_earliest(spark):
    same = post(1, "https://open.melodia.example/track/1")
    df = messages(spark, [same, same, post(2, "https://x.test/"), same])
    out = {r["post_id"]: (r["msg_id"], r["n_deliveries"])
           for r in posts.first_deliveries(df).collect()}
    assert out == {1: (0, 3), 2: (2, 1)}


# Made-up payloads: what a strict JSON parser takes for one object, and what it refuses.
@pytest.mark.parametrize("payload, valid", [
    ('{"id":1,"text":"a"}', True), (' {"lang":"x","lang":"y"}\n', True), ("{}", True),
    ('{"id":"no number","text":null}', True),
    ('{"id":1} and more', False), ('{"id":1}{"id":2}', False), ('{"id":1},{"id":2}', False),
    ('{"id":1}] x', False), ('{"id":1},"closed":true} x', False), ("{'id':1}", False),
    ('{"text":"a\nb"}', False), ('{"id":NaN}', False), ("[1]", False), ("null", False),
    ("", False), (None, False)])
def test_only_one_strict_json_object_is_valid(spark, payload, valid):
    df = messages(spark, [payload])
    assert posts.post_fields(df).first()["is_valid"] is valid
    assert (posts.quarantine(df).first()["reason"] != "invalid_json") is valid


def test_wrong_weekday_name_is_no_time(spark):
    df = spark.createDataFrame([("Foo Mar 01 00:43:53 +0000 2022",), ("Tue Mar 01 00:43:53 +0000 2022",)], "t string")
    assert [r[0] is None for r in df.select(posts.created_at_ts(df.t)).collect()] == [True, False]


def test_a_post_counts_for_its_user_when_a_later_copy_names_them(spark):
    # Made-up deliveries of one post: the first lacks the user's id.
    def post(user: str) -> str:
        return ('{"id": 1, "text": "x", "user": {' + user + '}, "entities": {"urls": '
                '[{"expanded_url": "https://open.melodia.example/track/1?s=2"}]}}')

    log = spark.createDataFrame([(1, post('"name": "A"')), (2, post('"id": 7, "name": "A"'))], "msg_id bigint, value string") \
        .withColumn("msg_ts", F.current_timestamp())
    row = posts.user_link_activity(log).first()
    assert (row["user_id"], row["n_posts"], row["n_links"]) == (7, 1, 1)
