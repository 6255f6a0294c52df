"""Corpus operations on texts against brute force, round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from atelier.llm import frames_of_reference, languages, mixing, near_duplicates, packing, personal_data, repeated_passages, token_files, tokens
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, cell string, family long"  # the last two clash with names used inside
LETTERS = [a + b for a in "bdfgklmn" for b in "aeiou"]


def made_up(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(LETTERS, k=pick.randint(1, 3))) for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Copies, near copies, a passage shared by all kinds of texts, and empty, blank, short and long ones."""
    base, shared = made_up(0, 120), made_up(1, 40)
    near = [base[:i] + ["x"] + base[i + 1 :] for i in (3, 50, 90)]
    apart = [made_up(i, 60) + shared + made_up(i + 100, 20) for i in range(2, 8)]
    return [None, "", " \t\n", "one", "one", "Two  words", "two words", "é́ ß <|endoftext|> \x01", " ".join(made_up(9, 9000)), *(" ".join(t) for t in [base, base, *near, *apart]), " ".join(["again"] * 90)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "c", 1) for i, t in enumerate(odd_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_equal_brute_force(documents, empty):
    sets = {}
    for i, text in enumerate(odd_texts()):
        words = (text or "").lower().encode().split()
        size = min(3, len(words))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(documents, shingle_words=3, similarity_percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), g, i == g) for i, g in group.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    base = made_up(0, 100)
    rows = [(i, " ".join(base[:i] + [f"w{i}"] + base[i + 1 :])) for i in range(60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_repeated_passages_equal_brute_force(documents, empty):
    texts = {i: (t or "").encode().split() for i, t in enumerate(odd_texts())}
    times = Counter(tuple(w[j : j + 35]) for w in texts.values() for j in range(len(w) - 34))
    expected = {}
    for i, words in texts.items():
        gone = {k for j in range(len(words) - 34) if times[tuple(words[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = repeated_passages.remove_repeated_passages(documents, window=35).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_sequences_hold_every_token_once(documents, empty, tokenizer):
    coder = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_sequences(documents, tokenizer, capacity=256).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(odd_texts()):
        ids = b"".join(p["ids"] for p in sorted(pieces[i], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*coder.encode(text or "", add_special_tokens=False).ids, 2]
    for rows in sequences.values():
        rows.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in rows]).tolist()
        assert [p["offset"] for p in rows] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_sequences(empty, tokenizer).count() == 0


def test_packing_needs_little_room_for_words(documents, tokenizer):
    order = ["sequence_id", "offset"]
    expected = packing.pack_sequences(documents, tokenizer).orderBy(order).collect()
    assert packing.pack_sequences(documents, tokenizer, word_room=1 << 12).orderBy(order).collect() == expected


def test_token_files_round_trip(documents, empty, tokenizer, tmp_path):
    coder = Tokenizer.from_file(tokenizer)
    files = token_files.write_token_files(documents, str(tmp_path), tokenizer)
    before = 0
    for row, (i, text) in zip(sorted(token_files.read_token_files(files, str(tmp_path)).collect()), enumerate(odd_texts()), strict=True):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, before, ids)
        before += len(ids)
    none = token_files.write_token_files(empty, str(tmp_path), tokenizer)
    assert token_files.read_token_files(none, str(tmp_path)).count() == 0


@pytest.mark.parametrize("values", [[], [5], [2**32 - 1, 0], range(300), [7] * 127 + [2**31]])
def test_packed_integers_round_trip(values):
    assert frames_of_reference.decode(frames_of_reference.encode(np.array(values, np.uint32))).tolist() == list(values)


def test_words_are_encoded_as_in_their_text(tokenizer):
    text = "Don't  I'LL\t123 ́x a\x01b \x1c z\x85w İstanbul 中文👍🏽 <|startoftext|>q"
    ids = np.frombuffer(tokens.word_encoder(tokenizer).encode(text.encode()), "<u4").tolist()
    assert ids == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "text,kinds",
    [
        ("mail a.b@c.example, a@b@c.d", ["email", "email"]),
        ("1.2.3.4.5 and 1.2.3.256", ["ip"]),
        ("0" * 5000 + "1.2.3.4", ["ip"]),
        ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", ["card"]),
        ("call +1 (555) 010-9999", ["phone"]),
        ("GB82 WEST 1234 5698 7654 32 AND MORE, GB83 WEST 1234 5698 7654 32", ["iban"]),
        ("ssn 078-05-1120", ["ssn"]),
        ("part 078-05-1120", []),
        ("1" * 50_000 + "@" + "a" * 50_000, []),
    ],
)
def test_personal_data_kinds(text, kinds):  # the numbers are published examples, not anyone's
    assert [s.kind for s in personal_data.find_spans(text)] == kinds


def test_personal_data_of_odd_rows(documents, empty):
    found = {r["doc_id"]: r for r in personal_data.personal_data(documents).collect()}
    assert [found[i]["masked"] for i in range(5)] == odd_texts()[:5] and not found[0]["spans"]
    assert personal_data.personal_data(empty).count() == 0
    assert personal_data.mask("at a@b.cd now", personal_data.find_spans("at a@b.cd now")) == "at [EMAIL] now"


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = languages.train(documents.where("doc_id % 4 <> 2"))
    found = languages.identify(documents.where("doc_id % 4 = 2"), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    text = {r["lang"]: r["text"] for r in documents.where("n_chars > 2000").orderBy("doc_id").collect()}
    mixed = dict(model.mixture(text["de"][:2000] + " " + text["fr"][:2000], 3.0))
    assert set(mixed) == {"de", "fr"} and min(mixed.values()) > 0.35
    assert model.mixture("12 !", 3.0) == model.mixture(None, 3.0) == []


def test_languages_without_labels(documents, empty):
    unlabelled = documents.selectExpr("*", "string(NULL) AS lang")
    assert {r["lang_pred"] for r in languages.identify(documents, languages.train(unlabelled)).collect()} == {"und"}
    assert languages.identify(empty, languages.LanguageModel([], np.zeros((languages.CELLS, 0)))).count() == 0


@pytest.mark.parametrize("prior", ["1.0", "CASE WHEN doc_id % 2 = 0 THEN 0.5 ELSE 1.5 END"])
def test_mix_meets_its_targets(documents, prior):
    rows = mixing.mix_sources(documents, prior=prior).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and (rows["taken"] >= 0).all()
    groups = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(groups["taken"] - groups["target"]) <= 1).all() and (groups["target"] <= 3 * groups["size"] + 1e-6).all()
    assert abs(groups["target"].sum() - rows["size"].sum()) < 1e-6


def test_balance_equals_another_solver(spark):
    rng = np.random.default_rng(4)
    sizes = {name: rng.integers(0, 400, n) for name, n in (("a", 300), ("b", 50), ("c", 20), ("none", 3))}
    sizes["none"][:] = 0
    aims = {"a": 0.3, "b": 1.7, "c": 3.0, "none": 0.0}
    rows = spark.createDataFrame([(name, int(s), 1.0) for name in sizes for s in sizes[name]], "group string, size long, prior double")
    targets = spark.createDataFrame([(name, float(share * sizes[name].sum())) for name, share in aims.items()], "group string, target double")
    found = {r["group"]: r["multiplier"] for r in mixing.balance(rows, targets).collect()}
    assert found["none"] == 0
    for name in "ab":
        low, high = -10.0, 10.0
        for _ in range(200):
            middle = (low + high) / 2
            given = (sizes[name] * np.minimum(3, np.exp(np.minimum(middle * sizes[name], 5)))).sum()
            low, high = (middle, high) if given < aims[name] * sizes[name].sum() else (low, middle)
        assert found[name] == pytest.approx(low, rel=1e-6)
    assert (np.exp(np.minimum(found["c"] * sizes["c"][sizes["c"] > 0], 5)) >= 3 - 1e-6).all()


def test_long_documents_are_repeated_first(spark):
    rows = [(i, " ".join(["w"] * (5 if i % 2 else 200)), "grows" if i < 200 else "shrinks", "", 0) for i in range(1200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    share = (mixed["taken"] / mixed["size"]).groupby([mixed["doc_id"] < 200, mixed["size"]]).mean()
    assert share[True][200] != pytest.approx(share[True][5], abs=0.1)


def test_mix_of_nothing(empty):
    assert mixing.mix_sources(empty).count() == 0
