"""Each corpus operator against a brute-force version, a round trip or held-out rows, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartograph.llm import exact_dedup
from cartograph.llm import near_duplicates as near
from cartograph.llm.bpe import encode_documents, read_tokenizer
from cartograph.llm.exact_dedup import drop_copies, golomb_decode, golomb_encode, mark_copies
from cartograph.llm.html_text import render
from cartograph.llm.language import identify_languages, training_counts
from cartograph.llm.mixing import mix
from cartograph.llm.near_duplicates import drop_near_copies, similar_documents
from cartograph.llm.secrets import find_secrets
from cartograph.llm.toxicity import score_toxicity
from cartograph.llm.url_filter import judge_urls
from cartograph.llm.vector_search import top_matches

SCHEMA = "doc_id long, text string, lang string, source string, size long, row string, kept boolean"


def words(rng: random.Random, n: int, of: int = 400) -> str:
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, repeated rows, nulls in every column, empty and very long texts."""
    rng = random.Random(3)
    base = [words(rng, 120) for _ in range(12)]
    texts = base + [base[0].upper(), base[1], base[1]]
    for text in base[:4]:
        for _ in range(5):
            parts = text.split()
            for _ in range(rng.randrange(4)):
                parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
    texts += [None, None, "", " \n", "one", "two words", "x" * 200_000, words(rng, 60_000, 50_000)]
    rows = [(i, t, "en", f"s{i % 4}", i, "r", True) for i, t in enumerate(texts)]
    return rows + [rows[1], rows[1], (None, base[2], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    spark.createDataFrame(odd_rows(), SCHEMA).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def normal_bytes(text: str | None) -> bytes:
    """A text as exact copies are compared: A-Z lower-cased, null like empty."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 44, n, dtype=np.uint64))
        assert (golomb_decode(golomb_encode(values)) == values).all()


@pytest.mark.parametrize("broadcast", [2_000_000, 3])
def test_copies_match_grouping_by_text(docs, monkeypatch, broadcast):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_ROWS", broadcast)
    rows = odd_rows()
    groups: dict[bytes, list] = {}
    for row in rows:
        groups.setdefault(normal_bytes(row[1]), []).append(row[0])
    expected = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items() for i in ids)
    marked = mark_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in marked) == expected
    assert sum(r.kept for r in marked) == len(groups)
    stay = drop_copies(docs)
    assert stay.schema == docs.schema
    assert sorted(normal_bytes(r.text) for r in stay.collect()) == sorted(groups)


def brute_force_links(texts: list) -> tuple[list[int], list[int]]:
    """Number of similar texts and the first text of the component, for each text."""
    sets = [set(near.shingles(t).tolist()) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return links, root


@pytest.mark.parametrize("block", [512, 4])
def test_near_copies_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = odd_rows()
    links, root = brute_force_links([r[1] for r in rows])
    smallest = {}
    for row, r in zip(rows, root):
        smallest[r] = min(smallest.get(r, 1e9), 1e9 if row[0] is None else row[0])
    expected = sorted((str(row[0]), n, smallest[r]) for row, n, r in zip(rows, links, root))
    found = similar_documents(docs).collect()
    assert sorted((str(r.doc_id), r.links, 1e9 if r.class_id is None else r.class_id) for r in found) == expected


def test_near_copies_of_long_texts_are_found(spark):
    rng, pairs = random.Random(5), []
    for _ in range(12):
        text = words(rng, 64_500, of=1_000_000).split()
        # The two share 55,500 of 64,500 runs of words, a similarity of 0.86.
        pairs += [" ".join(text[:60_000]), " ".join(text[4_500:])]
    found = similar_documents(spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == {i: (i - i % 2, 1) for i in range(24)}


def test_one_near_copy_stays(docs):
    rows = odd_rows()
    texts = [r[1] or "" for r in rows]
    _, root = brute_force_links(texts)
    expected = len({r if t.split() else t for r, t in zip(root, texts)})
    stay = drop_near_copies(docs)
    assert stay.columns == docs.columns and stay.count() == expected


def test_groups_that_share_an_id_keep_one_document_each(spark):
    rng, rows = random.Random(8), []
    for other in (2, 3):
        text = words(rng, 200)
        rows += [(1, text), (other, text + " more")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([rows[0][1], rows[2][1]])


def test_sources_near_their_targets(docs):
    mixed = mix(docs, [3, 1, 2]).toPandas()
    assert len(mixed) == len(odd_rows())
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    sources = mixed.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), longest=("size", "max"))
    assert (sources["target"] <= 2 * sources.index + 1e-6).all()
    assert ((sources["taken"] - sources["target"]).abs() <= sources["longest"]).all()
    again = mix(docs, [3, 1, 2]).toPandas()
    assert sorted(map(str, mixed.values.tolist())) == sorted(map(str, again.values.tolist()))


def test_one_long_document_leaves_its_source_near_the_target(spark):
    rows = [(1000 * s + i, "w " * (300 if i else 30_000), f"s{s}") for s in range(20) for i in range(101)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1], budget_ratio=1.3).toPandas()
    sources = mixed.groupby(mixed["doc_id"] // 1000).agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((sources["taken"] - sources["target"]).abs() <= 300).all()


def test_water_filling_redistributes(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(10, "a"), (100, "b"), (90, "c")])]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3, 1, 2]).toPandas()
    assert dict(zip(mixed["source_size"], mixed["target"].round(6))) == {10: 20, 100: 100, 90: 180}


def test_tokens_match_the_public_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    text = read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = Tokenizer.from_str(text)
    rng = random.Random(1)
    pieces = ["a", "Σ", "İ", "ß", " ", "\x1c", "\x85", "\n", "é", "e\u0301", "'s", "'RE", "12", "½", "中", "😀", "<|endoftext|>", "<|", "K"]
    odd = spark.createDataFrame(
        [(i, "".join(rng.choices(pieces, k=rng.randrange(14)))) for i in range(500)], "doc_id long, text string")
    for table in (docs.select("doc_id", "text"), odd):
        for row in encode_documents(table, text).join(table.withColumnRenamed("doc_id", "i"), F.expr("doc_id = i")).dropDuplicates(["i"]).collect():
            expected = library.encode(row.text or "", add_special_tokens=False).ids
            assert row.ids == expected and row.n_tokens == len(expected)
            decoded = library.decode(expected, skip_special_tokens=False)
            assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("bad.com", "/x", "block"), ("a.bad.com", "/x/y", "allow"), ("tie.org", "/", "allow"), ("tie.org", "/", "block")],
        "host string, path string, verdict string")
    cases = {
        "http://bad.com/": ("com/", "allow"), "http://WWW.Bad.com/xyz?q#f": ("bad.com/x", "block"),
        "s://a.bad.com/x/yz/1": ("a.bad.com/x/y", "allow"), "http://notbad.com/x": ("com/", "allow"), "http://com": (None, "allow"),
        "http://tie.org/": ("tie.org/", "block"), "bad.com/x": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
        "http://bad.com" + "/x" * 5000: ("bad.com/x", "block"), "http://" + "a." * 300 + "com/": ("com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages.unionAll(pages), rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages.unionAll(pages), rules).count() == 2 * len(cases)
    assert judge_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(cases)


def test_secrets_and_linked_parts(spark):
    # Credentials made up for this test.
    token = "aB3dE5fG7hI9jK1lM2nO4p"
    cases = {
        "Password: 'hunter22' \u017fecret=abcdefg": "assign:0:19",
        "token=abc": "",
        "AKIA" + "Q" * 16 + " " + "0f" * 12: "access:0:20,hex:21:45",
        f"alone {token} here": "",
        f"login=alice {token} at https://db.example.com": "login:0:11,token:12:34,endpoint:38:60",
        f"login=alice {'. ' * 200}{token}": "",
        None: "", "": "",
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_secrets(rows).collect()}
    assert [found[i].spans for i in range(len(cases))] == list(cases.values())
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:19").hexdigest() and found[2].n_access == found[2].n_hex == 1


def test_visible_text_is_laid_out():
    page = """<title>no</title><h1>Big &amp; bold</h1><p>one <b>two</b>
        three<p hidden>no<div>four<br>five</div><ol><li>a<li>b<ul><li>c</ul></ol>
        <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><script>"</p>"</script><pre> x\n  y</pre>"""
    assert render(page) == (
        "Big & bold\n\none two three\n\nfour\nfive\n\n1. a\n2. b\n\n   - c\n\nName       Qty\napple pie  3\n\n x\n  y")
    assert render(None) == render("") == ""
    assert render("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("attributes, shown", [
    ('title="The hidden cost"', True),
    ('class="nav hidden md:block"', True),
    ("data-note='display: none' title=\"visibility:hidden\"", True),
    ('data-type=hidden aria-hidden="false"', True),
    ('style="color: red" title="a > b" style="display:none"', True),
    ('style="background: url(hidden.png); display: block"', True),
    ("title=the\u00a0hidden\u00a0cost", True),
    ("hidden", False),
    ('class="a"HIDDEN=""', False),
    ('title="x" style = "color:red; Display : none"', False),
    ("style=visibility:hidden", False),
    ("style='display&#58;none'", False),
])
def test_only_hiding_attributes_hide(attributes, shown):
    for tag in ("body", "div", "a"):
        assert render(f"<{tag} {attributes}>some text</{tag}>") == ("some text" if shown else "")


def test_languages_and_toxicity_of_held_out_rows(spark):
    rng = random.Random(5)
    stems = {"aa": ["bak", "tor", "min"], "bb": ["schl", "zig", "ung"]}
    rows = []
    for i in range(400):
        lang, toxic = rng.choice(list(stems)), int(i % 4 == 0)
        text = ["".join(rng.choices(stems[lang], k=2)) for _ in range(rng.randrange(5, 120))]
        if toxic:
            text[rng.randrange(len(text))] = "vilest" + rng.choice(["", "er", "ly"])
        rows.append((i, " ".join(text), lang, toxic))
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    new = known.where("doc_id % 5 = 0").unionByName(
        spark.createDataFrame([(None, None, None, None), (900, "12 34", None, None), (901, "", None, None)], known.schema))
    old = known.where("doc_id % 5 != 0")
    truth = {r[0]: r[2:] for r in rows}
    langs = {r.doc_id: r for r in identify_languages(new, old).collect()}
    assert all(langs[i].lang_pred == truth[i][0] for i in range(0, 400, 5))
    assert [langs[i].lang_pred for i in (None, 900, 901)] == ["und"] * 3
    scores = {r.row.doc_id: r.toxicity for r in score_toxicity(old.unionByName(new), old.select("doc_id", "toxic")).collect()}
    right = sum((scores[i] >= 0.5) == truth[i][1] for i in range(0, 400, 5))
    assert right >= 76 and scores[None] == scores[901] == 0


def test_a_repeated_text_is_learned_from_once(spark):
    rng = random.Random(4)
    rows = [("the same text", "en")] * 3000 + [(words(rng, 20), "en") for _ in range(300)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert len(training_counts(labelled, "text", "lang", 4000)[1]) == 301
    assert 50 <= len(training_counts(labelled, "text", "lang", 100)[1]) <= 150


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).astype(float).tolist()) for i in range(0, 600, 2)]
    vectors += [vectors[0], vectors[25], (7, None), (9, []), (11, [1.0] * 7 + [None]), (13, [float("nan")] * 8), (100, [1.0] * 3)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, score int")
    whole = [(i, np.floor(np.array(v) * 256).astype(np.int64)) for i, v in vectors
             if v and all(x is not None and np.isfinite(x) for x in v)]
    expected = []
    for a, (i, query) in enumerate(whole):
        if i % 50 == 0:
            scores = sorted((-int(query @ v), j) for b, (j, v) in enumerate(whole) if b != a and len(v) == len(query))
            expected.extend((i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1))
    assert sorted(map(tuple, top_matches(table, "id % 50 = 0").collect())) == sorted(expected)


def test_empty_tables_give_empty_results(spark, nothing):
    text = read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        mark_copies(nothing), drop_copies(nothing), similar_documents(nothing), drop_near_copies(nothing), mix(nothing, [1]),
        encode_documents(nothing, text), find_secrets(nothing), identify_languages(nothing, nothing), score_toxicity(nothing, labels),
        top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
    ):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    import corpus_pipeline as pipeline

    for _, stage in pipeline.STAGES[1:4]:
        assert stage(spark, docs, "").schema.names == docs.columns
