"""Deduplication against brute-force versions, on small invented corpora."""

import numpy as np
import pytest

import corpus_pipeline
from dialmart.llm import passage_dedup, text_dedup
from dialmart.llm.components import connected_components
from dialmart.llm.minhash import near_duplicates, one_of_each, parities
from dialmart.llm.projection_forest import linked_vectors
from dialmart.llm.string_runs import LoserTree, common_prefix, read_run, write_run
from tests.llm.texts import frame, odd_texts, prose


def corpus():
    """Copies, texts that differ in a word, and passages quoted by many texts."""
    quote, base = prose(100, 150), prose(101, 300)
    edited = [" ".join(w if k != 7 * i + 3 else f"edit{i}" for k, w in enumerate(base.split())) for i in range(12)]
    quoting = [f"{prose(200 + i, 30 + i)} {quote} {prose(300 + i, 20)}" for i in range(12)]
    return [*odd_texts(), base, base.upper(), *edited, *quoting, f"{quote} {quote}", *(prose(400 + i, 40) for i in range(9))]


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(lower[k:k + 5]) for k in range(max(1, len(lower) - 4))} if lower else set()


@pytest.mark.parametrize("least", [80, 85])
def test_near_duplicates_are_those_of_all_pairs(spark, least):
    base = prose(102, 300).split()
    edited = " ".join("edit" if k % 50 == 20 else w for k, w in enumerate(base))  # similar by 82 %
    texts = [*corpus(), " ".join(base), edited]
    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]) > 0]
    wanted = smallest_reachable(range(len(texts)), pairs)
    assert (wanted[len(texts) - 1] == len(texts) - 2) == (least == 80)
    rows = near_duplicates(frame(spark, texts), least_percent=least).collect()
    assert {r.id: (r.n_shingles, r.component) for r in rows} == {i: (len(sets[i]), wanted[i]) for i in wanted}
    kept = one_of_each(frame(spark, texts), **({} if least == 80 else {"least_percent": least}))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in wanted if wanted[i] == i]


def test_repeated_rows_are_kept_once_and_rows_without_an_id_stay(spark):
    rows = frame(spark, [(5, prose(1, 80)), (5, prose(1, 80)), (9, prose(1, 80)), (None, prose(1, 80)), (None, None)])
    assert sorted((r.doc_id or -1) for r in one_of_each(rows).collect()) == [-1, -1, 5]


def test_rows_that_share_an_id_but_not_their_text_are_rows_of_their_own(spark):
    same, other = prose(1, 80), prose(2, 80)
    rows = frame(spark, [(5, same), (5, other), (5, prose(3, 80)), (7, other + " more"), (9, prose(4, 80)), (9, "")])
    rows = rows.withColumnRenamed("lang", "id").withColumnRenamed("source", "key")
    kept = one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(
        [(5, same), (5, other), (5, prose(3, 80)), (9, prose(4, 80)), (9, "")])
    assert sorted((r.id, r.component) for r in near_duplicates(rows).collect()) == [(5, 5)] * 3 + [(7, 5), (9, 9), (9, 9)]


def removed_words(texts, size=20):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone[k:k + size] = [True] * size
            seen.add(window)
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize("most", [10_000, 1])
def test_later_passages_are_removed(spark, monkeypatch, most):
    from dataclasses import replace
    monkeypatch.setattr(passage_dedup, "WORD_WINDOWS", replace(passage_dedup.WORD_WINDOWS, most_fragments=most))
    texts = corpus()
    rows = passage_dedup.remove_passages(frame(spark, texts)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in rows} == removed_words(texts)


def test_a_repeated_row_is_not_earlier_than_itself(spark):
    text = prose(1, 60)
    rows = frame(spark, [(1, text), (1, text), (2, " ".join(text.split()[5:48]) + " and more")])
    found = passage_dedup.remove_passages(rows).collect()
    assert sorted((r.id, r.n_words, r.n_removed) for r in found) == [(1, 60, 0), (1, 60, 0), (2, 45, 43)]


def removed_bytes(texts, first_stays, size=400):
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, text in enumerate(data):
        for k in range(len(text) - size + 1):
            places.setdefault(text[k:k + size], []).append((i, k))
    gone = [bytearray(len(x)) for x in data]
    for found in places.values():
        for i, k in found[1:] if first_stays else found if len(found) > 1 else []:
            gone[i][k:k + size] = b"\1" * size
    return data, gone


@pytest.mark.parametrize("first_stays", [False, True])
@pytest.mark.parametrize("most", [2000, 1])
def test_repeated_bytes_are_removed(spark, monkeypatch, most, first_stays):
    from dataclasses import replace
    monkeypatch.setattr(text_dedup, "BYTE_WINDOWS", replace(text_dedup.BYTE_WINDOWS, most_fragments=most))
    texts = corpus()
    data, gone = removed_bytes(texts, first_stays)
    for row in text_dedup.remove_repeats(frame(spark, texts), first_stays).collect():
        mask = bytes(gone[row.id])
        kept = bytes(b for b, g in zip(data[row.id], mask) if not g)
        assert (row.n_bytes, row.n_removed, row.kept) == (len(mask), sum(mask), kept)
        assert row.n_spans == len([x for x in mask.split(b"\0") if x])


def test_cut_texts_keep_their_columns_and_whole_characters(spark):
    quote = prose(1, 90).translate({ord(a): b for a, b in zip("aeiou", "äéîøü")})
    texts = [f"é{quote}é", f"cc{quote}d", None, "short"]
    rows = {r.doc_id: r for r in text_dedup.without_repeats(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "ccd", None, "short"]
    assert rows[1].source == "src0" and rows[1].n_chars == len(texts[1])


def test_pipeline_cuts_repeated_passages_of_51_words_and_none_of_50(spark):
    passage, shorter = prose(7, 51), prose(12, 50)
    texts = [f"{prose(8, 60)} #{passage}# {shorter}; {prose(9, 60)}", f"{prose(10, 60)} ({passage}) {prose(11, 60)} {shorter}, x"]
    assert 150 < len(shorter) < len(passage) < 400
    rows = {r.doc_id: r for r in corpus_pipeline.repeated_text(spark, frame(spark, texts), "").collect()}
    assert [rows[i].text for i in range(2)] == [texts[0], texts[1].replace(passage, "")]
    assert rows[1].n_chars == len(rows[1].text)


def test_words_of_a_cut_are_counted_whole():
    text = "one two,three fo ur five  six"
    for cut, words in (("one two", 2), ("ne two", 1), ("two", 1), ("three fo", 2), ("three f", 1), (" five ", 1), ("iv", 0), (text, 6)):
        gone = np.zeros(2 * len(text), bool)
        at = len(text) + text.index(cut)
        gone[at:at + len(cut)] = True
        data = np.frombuffer((text * 2).encode(), np.uint8)
        few = [text_dedup.short_runs(data, np.array([len(text), 0, len(text)]), gone, n).any() for n in (words, words + 1)]
        assert few == [False, True], cut


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates(empty).count() == 0
    assert passage_dedup.remove_passages(empty).count() == 0
    assert text_dedup.remove_repeats(empty).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_runs_merge_in_order_and_tell_shared_prefixes():
    rng = np.random.default_rng(5)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(0, 40)).tolist()) for _ in range(n)) for n in (7, 0, 30, 1, 12)]
    assert [read_run(write_run(r))[0] for r in runs] == runs
    merged = [(runs[r][k], n) for r, k, n in LoserTree([read_run(write_run(x)) for x in runs]).merge()]
    assert [s for s, _ in merged] == sorted(s for r in runs for s in r)
    assert [n for _, n in merged[1:]] == [common_prefix(a, b) for (a, _), (b, _) in zip(merged, merged[1:])]


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(5, k) for k in range(100, 160)] + [(7, 7), (3, 2), (2, 3)]
    wanted = smallest_reachable({x for p in links for x in p if p[0] != p[1]}, [p for p in links if p[0] != p[1]])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(wanted) and {r.id: r.component for r in rows} == wanted


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(8)
    base = rng.integers(1 << 62, size=3000, dtype=np.uint64)
    sets = [np.unique(base[rng.random(3000) < share]) for share in (1, 0.99, 0.9, 0.5, 0.01, 0)]
    words = parities(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, x in zip(sets, words):
        for b, y in zip(sets, words):
            differ = int(np.bitwise_count(x ^ y).sum())
            assert differ <= len(np.setxor1d(a, b)) and (len(np.setxor1d(a, b)) - differ) % 2 == 0


def test_linked_vectors_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[:60] + 0.1 * rng.standard_normal((60, 16)), centres[:5], centres[:5] * 2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    wanted = smallest_reachable(range(len(vectors)), list(zip(*(x.tolist() for x in np.nonzero(close)))))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.id: (r.n_links, r.component) for r in linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: (int(close[i].sum()), wanted[i]) for i in wanted} | {1000 + i: (0, 1000 + i) for i in range(6)}


def test_links_within_a_dense_group_are_found(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((9000, 64))
    vectors[:3000] = 3.4 * vectors[0] + rng.standard_normal((3000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = linked_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    found = np.array([r.n_links for r in rows.orderBy("id").collect()])
    assert wanted.sum() > 4_000_000 and (found <= wanted).all()
    assert found.sum() >= 0.99 * wanted.sum()


def test_links_within_a_narrow_cone_are_found(spark):
    rng = np.random.default_rng(9)
    vectors = 1.6 * np.ones(64) + rng.standard_normal((8000, 64))  # any two have a cosine of about 0.72
    vectors[4000:] = vectors[:4000] + 0.55 * rng.standard_normal((4000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = linked_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    found = np.array([r.n_links for r in rows.orderBy("id").collect()])
    assert wanted.sum() > 5000 and (found <= wanted).all()
    assert found.sum() >= 0.99 * wanted.sum()
