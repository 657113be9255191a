"""Quality rules, the quality classifier, web archives and the pipeline."""

import gzip
import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dialmart.llm.quality_classifier import fit, score_quality
from dialmart.llm.repetition import judge_repetition
from dialmart.llm.warc import archive_pages, normalise_file, read_archives, read_record, record_bytes
from tests.llm.texts import frame, odd_texts, prose


def basic_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    triples = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_repetition_measures_are_those_of_plain_counting(spark):
    line = prose(5, 12)
    texts = [*odd_texts(), f"{prose(6, 90)}\n{line}\n{line}\n \n \n#*|", f"{prose(7, 100)} {prose(7, 100)} {prose(8, 20)}",
             "\n".join([line] * 9), prose(9, 400)]
    rows = {r.doc_id: r for r in judge_repetition(frame(spark, texts).withColumnRenamed("lang", "kept")).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == basic_measures(text)
        assert not (r.kept and r.base_failed)
    assert rows[len(texts) - 1].kept and not rows[len(texts) - 3].kept


def test_classifier_tells_unseen_texts_apart(spark):
    good = [prose(k, 80) for k in range(120)]
    bad = [" | ".join(prose(1000 + k, 40).upper().split()) for k in range(60)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180) if i % 4] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(0, 180, 4))
    assert 0 <= scores[180] == scores[181] <= 1


def test_without_labels_every_score_is_even(spark):
    docs = frame(spark, ["some text"])
    weights = fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert not weights.any() and score_quality(docs, weights).first().score == 0.5


def test_archived_pages_come_back_whole(spark, tmp_path):
    long, other = "<p>" + prose(1, 40) + "</p>", "<p>é" + prose(2, 5000) + "\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(4, long), (2, long), (9, long), (3, "short"), (5, "short"), (6, None), (7, ""), (8, other), (None, other), (2, long)]
    index = archive_pages(spark.createDataFrame(pages, "page_id long, html string"), str(tmp_path / "archive"))
    rows = read_archives(index).collect()
    wanted = []
    for page, html in pages:
        payload = (html or "").encode()
        first = min(p for p, h in pages if p and h == html) if len(payload) >= 100 else page
        refers = None if first == page else first
        wanted.append((page, len(payload), hashlib.sha256(payload).hexdigest(), refers, payload if refers is None else None))
    key = lambda x: (x[0] is not None, x[0] or 0, x[2])
    found = [(r.id, r.payload_bytes, r.digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(found, key=key) == sorted(wanted, key=key)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows)


def test_a_normalised_archive_has_a_member_for_each_record(tmp_path):
    payloads = [b"a" * n for n in (0, 1, 3_000_000, 17)]
    records = [record_bytes(i, p, hashlib.sha256(p).hexdigest(), None) for i, p in enumerate(payloads)]
    source, target = tmp_path / "one.warc.gz", tmp_path / "many.warc.gz"
    source.write_bytes(gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:])))
    assert normalise_file(str(source), str(target)) == 4
    places = [tuple(map(int, x.split())) for x in (tmp_path / "many.warc.gz.idx").read_text().splitlines()]
    data = target.read_bytes()
    assert [read_record(data[a:a + n])[5] for a, n in places] == payloads
    assert gzip.decompress(data) == b"".join(records)


def test_pipeline_keeps_one_copy_and_packs_every_token(spark, tmp_path):
    import corpus_pipeline

    good = [prose(k, 120) for k in range(40)]
    texts = [*good, good[0], good[1], "too short", None, *(" | ".join(prose(900 + k, 60).upper().split()) for k in range(20))]
    docs = frame(spark, texts)
    for name in ("id", "key", "removed", "__removed_", "kept", "score", "n_words", "worst"):  # names that stages use for their own columns
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 44)) for i in range(64)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        assert kept.where("kept != concat('kept', doc_id) or score != concat('score', doc_id) or id != concat('id', doc_id)").count() == 0
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert len(totals) == 40 and all(r.n == r["all"] for r in totals)
