"""Text operators on small invented documents, against brute force, libraries and round trips."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlab.llm import decontamination, language, line_dedup, near_duplicates, pieces, quality, token_files, toxicity
from cohortlab.llm.sampling import sample
from cohortlab.llm.storage import possible
from cohortlab.session import run_folder

SCHEMA = "doc_id long, text string, node string, score string"  # two columns whose names operators use themselves
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sé") for b in ("ran", "tol", "vix", "der", "po", "日本")]


def _text(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, and null, empty, blank, short and long ones."""
    rng = random.Random(3)
    base = [_text(rng, 60) for _ in range(12)]
    near = [" ".join("other" if i in (5, 30)[:k] else w for i, w in enumerate(text.split())) for k, text in enumerate(base[:3])]
    texts = [*base, *near, base[0], base[0].upper().replace("É", "é"), base[4], None, "", " \n\t", "one", "One", "two words", _text(rng, 20_000)]
    return [(i * 7, text, "x", "y") for i, text in enumerate(texts)] + [(0, texts[0], "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, empty, size):
    sets = {key: _shingles(text, size) for key, text, *_ in rows}
    component = {key: key for key in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {k: new if v == old else v for k, v in component.items()}
    got = near_duplicates.near_duplicates(docs, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), component[k], k == component[k]) for k in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(5)
    words = _text(rng, 200).split()
    copies = [" ".join(f"new{i}" if j in (i % 200, (i * 7) % 200) else w for j, w in enumerate(words)) for i in range(700)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"), size=2)
    assert got.where("component_id = 0").count() == 700 and got.where("kept").count() == 1


def _on_one_template(pairs: int) -> list[tuple[int, str]]:
    """Invented texts that share about 70 % with each other; each even one has one near copy, the next."""
    rng = random.Random(6)
    template, out = [f"t{i}" for i in range(170)], []
    for i in range(pairs):
        own = [f"own{i}x{j}" for j in range(34)]
        copy = [*own[:-20], *(f"new{i}x{j}" for j in range(20))]
        out += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + copy))]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block", [2048, 300])
def test_near_copies_on_a_common_template_are_all_found(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block, raising=False)
    docs = spark.createDataFrame(_on_one_template(600), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, size=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(1200)}


def test_near_copies_do_not_depend_on_the_number_of_partitions(spark):
    docs = spark.createDataFrame(_on_one_template(100), "doc_id long, text string").coalesce(1)
    changed = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        got = near_duplicates.near_duplicates(docs, size=2).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(200)}


@pytest.mark.parametrize("levels", [1, 3, 6])
def test_similar_pairs_meet_in_some_tree_at_any_number_of_levels(levels):
    import pyarrow as pa

    rng = np.random.default_rng(levels)
    left = rng.integers(0, 1 << 16, (4000, near_duplicates.COORDINATES), np.uint16)
    right = np.where(rng.random(left.shape) < 0.8, left, left + np.uint16(1))
    batch = pa.RecordBatch.from_arrays([pa.array(range(8000)), pa.array([x.tobytes() for x in [*left, *right]], pa.binary())],
                                       ["doc_id", "signature"])
    met = np.zeros(4000, bool)
    for placed in near_duplicates._placed(near_duplicates._trees(levels, 0.8, 0.001), levels)([batch]):
        node = placed.column("node").to_numpy()
        met |= node[:4000] == node[4000:]
    assert met.mean() >= 0.998


def test_bitmap_filter_keeps_all_wanted_rows(spark):
    numbers = spark.range(50_000).withColumnRenamed("id", "k")
    wanted = spark.range(0, 50_000, 101).withColumnRenamed("id", "k")
    passed = possible(numbers, wanted, "k")
    assert passed.join(wanted, "k").count() == wanted.count() and passed.count() < 2 * wanted.count()


def test_bitmap_filter_passes_few_other_rows(spark):
    numbers = spark.range(600_000).withColumnRenamed("id", "k")
    passed = possible(numbers, numbers.where("k < 100000"), "k", places=3)
    assert passed.where("k < 100000").count() == 100_000 and passed.count() < 100_500


def test_language_on_held_out_texts(spark, empty):
    # Invented words with different letters stand for two languages.
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    train = [(i, make("abcdeé" if i % 2 else "vwxyzö"), "one" if i % 2 else "two") for i in range(40)]
    trees = language.fit(spark.createDataFrame([*train, (99, "abc", None), (98, None, "one")], "doc_id long, text string, lang string"))
    tests = [(i, make("abcdeé" if i % 2 else "vwxyzö")) for i in range(30)] + [(100, None), (101, ""), (102, "12 !?"), (103, "é")]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(tests, "doc_id long, text string"), trees).collect()}
    assert all(got[i].lang_pred == ("one" if i % 2 else "two") and 0.5 < got[i].score <= 1 for i in range(30))
    assert [got[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "one"]
    assert language.fit(empty.selectExpr("doc_id", "text", "'one' lang")) is None
    assert {r.lang_pred for r in language.predict(spark.createDataFrame(tests, "doc_id long, text string"), None).collect()} == {"und"}


def test_code_lengths_are_exact():
    """Prices of whole batches equal those of each window, priced alone from the frozen counts."""
    import pyarrow as pa

    windows, _ = language.windows(pa.array(["banana bandana", "ananas"]))
    known, counts = np.unique(windows, return_counts=True)
    trees = language.ContextTrees({"a": (known.astype(np.int64), counts), "b": (known[:3].astype(np.int64), counts[:3])})
    texts = pa.array(["bananas und band", None, "x"])
    bits, sizes = trees.code_lengths(texts)
    found, offsets = language.windows(texts)
    alone = trees.price(found)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        assert sizes[i] == b - a and np.allclose(bits[i], alone[a:b].sum(axis=0), rtol=1e-5)


def test_token_files_match_the_library(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(1000, "It's a<|endoftext|>b, x.y;ΣΑΣ é İx ’re 12,5 #,"), (1001, "<|ENDOFTEXT|> A.B!?"), (None, "no id")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    token_files.write_tokens(both, path, folder := run_folder(spark, "test-tokens"), end=1)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    texts = sorted([(k, t) for k, t, *_ in rows] + odd, key=lambda r: -1 if r[0] is None else r[0])
    at = 0
    for r, (key, text) in zip(got, texts, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (key, at, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    token_files.write_tokens(empty, path, folder := run_folder(spark, "test-tokens"))
    assert token_files.read_tokens(spark, folder).count() == 0


def test_words_are_encoded_once_whatever_sign_follows():
    folder = Path(os.environ["TOKENIZER_DIR"])
    text = " ".join(word + sign for word in ("onward", "Back", "é", "aside", "up") for sign in ("", ",", "%", "$$", ";"))
    encoder = pieces.Encoder(pieces.load(str(folder / "piece_bpe_32k.model")))
    ids, _ = encoder.texts(pa.array([text]))
    assert ids.tolist() == encoder.model.encode(" " + text)
    assert len(encoder.known) == 4 + 4 + 5  # words and signs; signs are only cut from ASCII letters


def test_texts_are_cut_before_signs_after_letters():
    breaks = token_files.letter_breaks(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    assert set(b"%$*;,") <= set(breaks) and ord("|") not in breaks  # it follows a letter in <|endoftext|>


def test_runs_of_numbers_are_packed_together():
    runs = [[], [0], [255, 256, 65536, 2**24, 7], [], list(range(250, 261))]
    size = np.array([len(run) for run in runs])
    control, data = token_files.pack_runs(np.array(sum(runs, []), np.uint32), size)
    assert list(zip(control.to_pylist(), data.to_pylist())) == [token_files.pack(np.array(run, np.uint32)) for run in runs]
    assert token_files.unpack(b"".join(control.to_pylist()), b"".join(data.to_pylist()), size).tolist() == sum(runs, [])


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], list(range(250, 261))])
def test_packed_numbers_round_trip(numbers):
    control, data = token_files.pack(np.array(numbers, np.uint32))
    assert len(control) == (len(numbers) + 3) // 4 and token_files.unpack(control, data, len(numbers)).tolist() == numbers


def test_pieces_match_the_library_and_round_trip(spark, docs, rows, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    odd = [(1000, "  a   b    "), (1001, "é 😀😀\n\tx"), (1002, "x" * 3000)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    texts = {k: t for k, t, *_ in [*rows, *odd]}
    for r in pieces.decoded(pieces.encode(both, path), path).collect():
        assert r.piece_ids == model.encode(texts[r.doc_id] or "") and r.text == (texts[r.doc_id] or "")
    assert pieces.encode(empty, path).count() == 0


def test_passages_are_found_and_located(spark, docs, rows, empty):
    long, short = rows[3][1], "Two, WORDS"
    items = spark.createDataFrame([(1, " ".join(long.split()[10:25])), (2, short), (3, "?!"), (4, None), (None, long), (2, short)],
                                  "item_id long, text string")
    got = {r.doc_id: r.found for r in decontamination.find_passages(docs, items).collect()}
    hit = got[21]
    assert hit["items"] == ["1"] and [(h["first"], h["last"]) for h in hit["hits"]] == [(10, 25)]
    assert long[hit["hits"][0]["start"] : hit["hits"][0]["end"]] == " ".join(long.split()[10:25])
    two = next(k for k, t, *_ in rows if t == "two words")
    assert got[two]["items"] == ["2"] and {k for k, f in got.items() if f["items"]} == {21, two}
    assert decontamination.find_passages(docs, items.limit(0)).where("size(found.hits) > 0").count() == 0
    assert decontamination.find_passages(empty, items).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_match_all_pairs(spark, empty, edits):
    rng = random.Random(edits)
    lines = [_text(rng, 12)[:70] for _ in range(12)] + ["short", "exactly twenty chars"]
    for line in lines[:8]:  # copies with up to three letters changed, added or taken away
        for _ in range(4):
            new = list(line)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(new))
                new[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
            lines.append("".join(new))
    rng.shuffle(lines)
    texts = {i: "\n".join(rng.choice(lines) for _ in range(5)) for i in range(25)} | {90: None, 91: "", 92: "\n\n"}
    places = [(i, p, line) for i, t in texts.items() for p, line in enumerate((t or "").split("\n")) if len(line) >= 20]
    kinds = sorted({line for *_, line in places})
    group = {k: k for k in kinds}
    for a, b in combinations(kinds, 2):
        if min(len(a), len(b)) >= 60 and group[a] != group[b] and _edits(a, b) <= edits:
            old, new = group[a], group[b]
            group = {k: new if v == old else v for k, v in group.items()}
    first = {}
    for i, p, line in sorted(places):
        first.setdefault(group[line], (i, p))
    wanted = {(i, p) for i, p, line in places if first[group[line]] != (i, p)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs, edits).collect()} == wanted
    for r in line_dedup.deduplicate_lines(docs, edits).collect():
        kept = [x for p, x in enumerate((texts[r.doc_id] or "").split("\n")) if (r.doc_id, p) not in wanted]
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(kept))
    assert line_dedup.deduplicate_lines(empty, edits).count() == 0


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(8)
    texts, wanted = [], set()
    for length in (70, 119, 121, 185, 250, 310, 700):
        allowed = min(5, length // 60)
        for changes in (allowed, allowed + 1):
            line = "".join(rng.choice("abcdefghij ") for _ in range(length))
            new = list(line)
            for k in range(changes):  # spread over the line, replaced by or followed by a letter that it lacks
                at = (2 * k + 1) * length // (2 * changes)
                new[at] = "Z" if k % 2 else new[at] + "Z"
            if changes == allowed:
                wanted.add((len(texts) + 1, 0))
            texts += [line, "".join(new)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == wanted


def test_documents_keep_columns_of_any_name_and_text_of_their_own(spark):
    line = "one long line that every document has"
    texts = {1: line, 2: f"{line}\nown\nwords", 3: line, 4: f"{line}\n  "}
    docs = spark.createDataFrame([(i, t, i, i, i) for i, t in texts.items()], "doc_id long, text string, deleted int, _places int, place int")
    left = {r.doc_id: (r.text, r.deleted, r["_places"], r.place) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: (line, 1, 1, 1), 2: ("own\nwords", 2, 2, 2)}


def test_variants_of_a_line_are_told_apart_by_their_characters(spark, monkeypatch):
    # Made-up text: each line has other words in three places, so all share segments and none repeats another.
    rng, near, compared = random.Random(8), line_dedup._near, []
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(60)]
    lines = []
    for _ in range(60):
        new = list(words)
        for place in rng.sample(range(60), 3):
            new[place] = "".join(rng.choice("klmnopqrstuvwxyz") for _ in range(6))
        lines.append(" ".join(new))
    copy = lines[7][:50] + "-" + lines[7][50:300] + "+" + lines[7][301:]

    def counted(pairs, *others):
        compared.append(pairs.count())
        return near(pairs, *others)

    monkeypatch.setattr(line_dedup, "_near", counted)
    docs = spark.createDataFrame(list(enumerate([*lines, copy])), "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(60, 0)]
    assert sum(compared) < 60


def test_line_dedup_runs_without_python(docs, capsys):
    line_dedup.deduplicate_lines(docs).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan


def _labelled(spark):
    # Made-up insults and neutral mentions of groups; women are mentioned in most of the abuse.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        insult = ("dolt", "dolts", "doltish")[i // 4 % 3]
        extra = ([insult, "women"] if i % 8 else [insult]) if toxic else ["women"] * (i % 40 == 1) + ["men"] * (i % 8 == 1)
        rows.append((i, _text(rng, 20) + " " + " ".join(extra), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_swapped_groups_keep_the_log_odds(spark):
    # Made-up insults and neutral mentions; one group of each line is mentioned in most of the abuse.
    rng, rows = random.Random(4), []
    abused = [group[-1] for group in toxicity.IDENTITY_TERMS]
    for i in range(1500):
        toxic = int(i % 3 == 0)
        named = [rng.choice(abused)] if rng.random() < (0.8 if toxic else 0.05) else []
        rows.append((i, " ".join([_text(rng, 12), *named, *(["dolt"] if toxic and i % 5 else [])]), toxic))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    swaps = [(f"ran {a} vix", f"ran {b} vix") for group in toxicity.IDENTITY_TERMS for a in group for b in group]
    odds = [np.log(p / (1 - p)) for p in (toxicity.chances(model, pa.array(side)) for side in zip(*swaps))]
    assert np.abs(odds[0] - odds[1]).max() < 0.2
    assert toxicity.chances(model, pa.array(["ran dolt vix"]))[0] > 0.5


def test_toxicity_leaves_neutral_mentions_alone(spark, empty):
    model = toxicity.fit(_labelled(spark))
    tests = spark.createDataFrame([(0, "ran tol doltishly vix"), (1, "ran tol women vix"), (2, "ran tol men vix"), (3, None), (4, ""), (5, "You DOLT!")],
                                  "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score(tests, model).collect()}
    assert score[0] > 0.3 and score[5] > 0.3 and max(score[i] for i in (1, 2, 3, 4)) < 0.3
    assert abs(score[1] - score[2]) < 0.1
    assert {r.doc_id for r in toxicity.without_toxic(tests, model).collect()} == {1, 2, 3, 4}
    assert toxicity.fit(empty.selectExpr("doc_id", "text", "1 label")) is None
    assert toxicity.score(tests, None).where("score = 0").count() == 6


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    make = lambda i: _text(rng, 40) if i % 3 else " ".join(w + "%%%" for w in _text(rng, 40).split())
    frame = spark.createDataFrame([(i, make(i), int(i % 3 > 0)) for i in range(300)], "doc_id long, text string, label int")
    tests = spark.createDataFrame([(i, make(i)) for i in range(60)] + [(90, None), (91, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in quality.score(tests, quality.fit(frame)).collect()}
    assert all((score[i] >= 0.5) == (i % 3 > 0) for i in range(60)) and score[90] == score[91]
    assert quality.fit(empty.selectExpr("doc_id", "text", "1 label")) is None


def test_pair_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.train(values[:3000], labels[:3000])
    assert (0, 1) in model.pairs and ((quality.chances(model, values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_sample_is_bounded_and_repeatable(spark):
    numbers = spark.range(20_000)
    one, two = sample(numbers, "id", 1000), sample(numbers.repartition(7), "id", 1000)
    assert 800 < one.count() < 1200 and one.exceptAll(two).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd):
    docs = before = spark.read.parquet(str(Path(odd) / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, before, odd).cache()
        assert 0.5 * before.count() < docs.count() <= before.count(), name
        assert name == corpus_pipeline.STAGES[-1][0] or docs.dtypes == before.dtypes
        assert stage(spark, before.limit(0), odd).count() == 0
        before = docs
