"""The corpus pipeline, stage by stage and as a whole, on small made-up tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, class_id string"
PASSAGE = "seven grey herons stood along the frozen canal waiting for the first boats of spring"


def prose(seed: int, words: int = 40) -> str:
    """Different harmless words for every seed."""
    digest = hashlib.sha256(str(seed).encode()).hexdigest() * 4
    return " ".join("".join(chr(97 + int(c, 16)) for c in digest[k:k + 5]) for k in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with labelled texts; 'grumbleflop' stands for an insult, and the key is invented."""
    at = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i) + (" grumbleflop" if i % 4 == 0 else "") for i in range(200)}
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    texts |= {1000: None, 1001: "", 1002: "x" * 200_000, 1003: prose(3), 1004: f"{prose(1004)} {PASSAGE} {prose(1005)}",
              1006: prose(1006) + ' password = "abcdefgh12345"', None: prose(1007)}
    rows = [(i, t, "en", None, len(t or ""), None, None) for i, t in texts.items()]
    rows.append(rows[1])  # a repeated row
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_each_stage_decides_on_its_own_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}
    left = {}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        left[name] = {r.doc_id: r.text for r in kept.collect()}
    gone = {name: everything - set(kept) for name, kept in left.items()}
    assert gone == {"drop_toxic": {i for i in range(200) if i % 4 == 0}, "keep_one_of_each_group": {1003},
                    "drop_benchmark_passages": {1004}, "hide_secrets": set()}
    assert "abcdefgh12345" not in left["hide_secrets"][1006] and left["hide_secrets"][1000] is None


def test_stages_accept_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert packed == {i for i in range(200) if i % 4} | {1000, 1001, 1002, 1006, None}


def test_documents_with_rare_insults_are_dropped(spark, tmp_path):
    # Made-up words stand for insults; each is used by 5 of 20,000 labelled texts.
    insults = ["gromble", "snarfud", "wexitor", "plunkab", "drovish", "quaffen", "zibbert", "mofflar"]
    learned = [i for i in range(0, 20_000, 300) if zlib.crc32(str(i).encode()) % 4 != 2][:40]
    used = {i: insults[k % 8] for k, i in enumerate(learned)}
    rows = [(i, f"the quiet mill {used.get(i, 'river')} and the stone", int(i in used)) for i in range(20_000)]
    spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == set(range(20_000)) - set(used)


def test_every_label_counts_when_toxic_documents_are_dropped(spark, tmp_path):
    # A made-up word stands for an insult; all labelled texts with it are in the fold that is held out to measure scores.
    toxic = {i for i in range(2000) if zlib.crc32(str(i).encode()) % 4 == 2 and i % 5 == 0}
    spark.createDataFrame([(i, int(i in toxic)) for i in range(2000)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, f"the quiet mill {'gromble' if i in toxic else 'river'} and the stone") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, "a gromble at the mill")], "doc_id bigint, text string")
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == set(range(2000)) - toxic
