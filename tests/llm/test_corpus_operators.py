"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderscope.llm import chat_format, decontamination, mixing, personal_data, sharding, token_files
from ladderscope.llm.html_text import main_text
from ladderscope.llm.language_model import score_documents
from ladderscope.llm.near_duplicates import near_duplicate_groups
from ladderscope.llm.personal_data import find_personal_data, fit_judge, strict_spans
from ladderscope.llm.quality import judge_quality, keep_good
from ladderscope.llm.storage import RunFolder

# further columns have names that the operators use inside
DOCS = "doc_id long, text string, source string, size long, unit string, row string, u double, shard int"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def _documents() -> list[tuple]:
    rng = random.Random(1)
    base = _words(rng, 80)
    texts = [None, "", " \n ", "one", "One", "one two", "é " * 70, " ".join(_words(rng, 30_000)), " ".join(base), " ".join(base).upper()]
    for _ in range(25):
        changed = list(base)
        for k in rng.sample(range(80), rng.randint(1, 5)):
            changed[k] = rng.choice(base)
        texts.append(" ".join(changed))
    texts += [" ".join(_words(rng, rng.randint(1, 120))) for _ in range(25)]
    rows = [(i, text, [None, "a", "b"][i % 3], 1, "x", "y", 0.5, 3) for i, text in enumerate(texts)]
    return [*rows, rows[8], rows[8], (None, "no id", "a", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS)


@pytest.fixture(params=["rows", "empty"])
def any_docs(request, docs):
    return docs if request.param == "rows" else docs.limit(0)


def test_every_row_gets_a_result_even_in_empty_tables(spark, any_docs, tmp_path):
    labels = spark.createDataFrame([(8, 1), (9, 0), (None, None)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, None), (None, "one two")], "item_id long, text string")
    folder, rows = RunFolder(spark, "tests"), any_docs.count()
    assert judge_quality(any_docs, labels, folder).count() == rows
    assert keep_good(any_docs, labels, folder).columns == any_docs.columns
    assert decontamination.benchmark_hits(any_docs, benchmark, folder).count() == rows
    assert decontamination.drop_contaminated(any_docs, benchmark, folder).columns == any_docs.columns
    assert find_personal_data(any_docs).count() == rows
    assert score_documents(any_docs, folder).where("score <= 0 and base_score <= 0").count() == rows
    assert mixing.mixed_sizes(any_docs, folder).count() == rows
    assert mixing.mix(any_docs, folder).columns == any_docs.columns


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_equal_those_of_all_pairs(spark, docs):
    rows = [r for r in _documents() if r[0] is not None]
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicate_groups(docs, RunFolder(spark, "tests")).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicate_groups(docs.limit(0), RunFolder(spark, "tests")).count() == 0


def test_benchmark_hits_map_back_to_the_original_text():
    item = "Alpha, beta; GAMMA delta one two three four five six seven eight nine ten"
    automaton = decontamination.build_automaton([("7", item), ("8", "short item"), ("9", None)])
    text = f"Ünrelated start.\n{item.lower()}! And a SHORT--item"
    ranges, items = decontamination.scan(automaton, decontamination.normal_words(text))
    spans = [text[a:b] for a, b in decontamination.original_spans(text, ranges)]
    assert (spans, items) == ([item.lower(), "SHORT--item"], {"7", "8"})


def test_shards_are_equal_whole_and_numbered(spark, docs):
    placed = sharding.assign_shards(docs, RunFolder(spark, "tests"), shards=4).toPandas()
    assert len(placed) == docs.count()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.assign_shards(docs.limit(0), RunFolder(spark, "tests")).count() == 0


def test_best_fit_decreasing_equals_a_linear_search():
    rng = random.Random(2)
    sizes, capacity, bins = [rng.randint(1, 60) for _ in range(300)], 100, []
    expected = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(left, b) for b, left in enumerate(bins) if left >= sizes[i]]
        if not fitting:
            bins.append(capacity)
            fitting = [(capacity, len(bins) - 1)]
        expected[i] = min(fitting)[1]
        bins[expected[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, capacity) == expected


@pytest.mark.parametrize("step", [0, 1, 3, 900])
def test_elias_fano_returns_every_boundary(step):
    rng = np.random.default_rng(3)
    values = np.cumsum(rng.integers(0, step + 1, 1000))
    coded = token_files.EliasFano.encode(values)
    assert [coded.select(i) for i in range(1000)] == values.tolist()


def test_words_are_encoded_as_the_tokenizer_encodes_whole_texts():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(8)
    odd = [*"İßéΣςǅﬁ中한ŉ<|>'.,!-1Az\t\r\x0b\x0c\x00\x7f\u0307\u200d\xa0\u2003", " ", " ", "\n"]
    texts = ["TARİHİ.", "TARİHİ,", "", None, "<|endoftext|> A <|ENDOFTEXT|>"]
    for _ in range(5000):
        texts.append("".join(rng.choice([*odd, chr(rng.randint(32, 0xD7FF))]) for _ in range(rng.randint(1, 40))))
    for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())), strict=True):
        assert ids.tolist() == encoder._tokenizer.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), file, end_id=1)
    found = token_files.read_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    rows = sorted(_documents(), key=lambda r: (r[0] is not None, r[0] or 0))
    for row, got in zip(rows, found, strict=True):
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        assert (got.doc_id, got.start, got.n_tokens, got.ids_crc32) == (row[0], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_model_predicts_held_out_texts_better_than_frequencies(spark):
    rng = random.Random(4)
    # two invented languages that never mix within a text
    languages = [[f"{letter}{k}" for k in range(40)] for letter in "ax"]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=60))) for i in range(300)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), RunFolder(spark, "tests"))
    base, model = scored.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert model > 0.9 * base


def test_sources_share_the_mix_by_weight_up_to_twice_their_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 100)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 1,800 words by weights 3, 1, 2: a and null are full at 200, so b takes the rest
    assert targets == pytest.approx({"a": 200.0, None: 200.0, "b": 1400.0})


def test_strict_personal_data_and_respelled_forms():
    text = "a@b.c@d.e +1 (555) 010-9999, 4111 1111 1111 1111, 999.1.1.1 10.0.0.1"
    assert [text[a:b] for a, _, b in strict_spans(text)] == ["a@b.c", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.1"]
    finds = [(3, f"+1 (555) {k:03d}-{k + 1000}", "so ", " and") for k in range(100, 300)]
    judge = fit_judge(finds, [])
    other = "call (555) 010-9999 by 2024-05-17"
    assert [other[a:b] for a, _, b in judge.more_spans(other, [])] == ["(555) 010-9999"]


@pytest.mark.parametrize("address", ["anna.b (at) host dot org", "joe at example dot com", "max [at] web [dot] de"])
def test_spelled_out_addresses_are_found_after_learning_from_plain_ones(address):
    finds = [(0, f"user{k}.{k % 7}@mail{k % 9}.example.com", "so ", " and") for k in range(200)]
    text = f"write to {address}, we met at noon.Then we left"
    assert [text[a:b] for a, _, b in fit_judge(finds, []).more_spans(text, [])] == [address]


def test_spelled_out_addresses_need_no_digit_elsewhere_in_the_text(spark):
    # made-up addresses
    plain = [(k, f"so user{k}.{k % 7}@mail{k % 9}.example.com and") for k in range(300)]
    forms = ["anna (at) example.org", "anna [at] example.org", "Anna (At) host (Dot) org"]
    texts = [f"write to {form} and" for form in forms]
    rows = [*plain, *((5000 + k, text) for k, text in enumerate(texts))]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 5000").orderBy("doc_id").collect()
    spans = [[texts[k][s.start : s.end] for s in row.spans] for k, row in enumerate(found)]
    assert spans == [[form] for form in forms]


def test_kinds_are_learned_beside_many_copies_and_where_they_are_rare(spark, monkeypatch):
    # made-up numbers; the copies share one address, and phones stand in one text of fifty
    monkeypatch.setattr(personal_data, "SAMPLE_DOCS", 20)
    rows = spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 50 > 0, "a copy with 10.0.0.1 and more " * 5)
        .otherwise(F.format_string("so +1 (555) %03d-%04d and", F.col("id") % 900 + 100, F.col("id") % 8999 + 1000))
        .alias("text"),
    )
    asked = spark.createDataFrame([(-1, "so (555) 010-9999 and")], "doc_id long, text string")
    (found,) = find_personal_data(rows.union(asked)).where("doc_id = -1").collect()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 3, 17)]


def test_main_text_leaves_out_page_furniture():
    body = "A sentence that is long enough to stand in an article, &amp; more of it to read here."
    page = (
        f"<html><head><title>T</title></head><body><header>Site</header><div class='cookie-notice'>Cookies</div><nav>Home</nav>"
        f"<div><h2>Title</h2><p>{body}<p>Short.\n one<p>{body}</div><div id=comments><p>{body}</div><script>var a='<p>';</script>"
    )
    plain = body.replace("&amp;", "&")
    assert main_text(page) == "\n\n".join(["Title", plain, "Short. one", plain])
    assert main_text(f"<article><p>a<br>b</article><p>{body}") == f"a b\n\n{plain}"
    assert main_text(None) == main_text("") == ""


def test_an_article_element_outweighs_a_little_text_but_no_long_one():
    body = "A sentence that is long enough to stand in an article, and more of it to read here."
    teaser, rights = f"Read on: {body}", "All rights to the texts and images on these pages are reserved by their authors and owners."
    text = "\n\n".join([body] * 5)
    paragraphs = f"<p>{body}" * 5
    assert main_text(f"<article>{teaser}</article><div>{paragraphs}</div>") == f"{teaser}\n\n{text}"
    assert main_text(f"<article>{paragraphs}<p>End.</article><div>{rights}</div>") == f"{text}\n\nEnd."
    assert main_text(f"<article>{'<li>Salt' * 30}</article><div>{rights}</div>") == "\n\n".join(["Salt"] * 30)
    pages = "<p>1<p>2<p>3<p>4"
    assert main_text(f"<main>{pages}{paragraphs}{pages}</main>") == "\n\n".join([*"1234", text, *"1234"])


@pytest.mark.parametrize("around", ["<article>%s</article>%s", "<main><h1>T</h1>%s%s</main>", "<div><h1>T</h1>%s</div>%s", "%s%s"])
@pytest.mark.parametrize(
    "other",
    ["<div id='comments'><h3>Ten replies</h3>%s</div>", "<footer>%s</footer>", "<aside>%s</aside>", "<section class='comments'><article class='comment'>%s</article></section>"],
)
def test_furniture_goes_however_long_it_is(around, other):
    body = "A sentence that is long enough to stand in an article, and more of it to read here."
    said = "Something that a reader or the site has to say, at a length that no article would need."
    found = main_text(around % (f"<p>{body}" * 3, other % (f"<p>{said}" * 10)))
    assert found == "\n\n".join(["T"] * ("<h1>" in around) + [body] * 3)


def test_only_hidden_elements_count_as_hidden():
    body = "A sentence that is long enough to stand in an article, and more of it to read here."
    shown = "".join(f"<p {a}>{body}" for a in ("title='a hidden gem'", "data-x=hidden", "aria-hidden=false", "style='display: block'"))
    gone = "".join(f"<p {a}>{body}</p>" for a in ("hidden", "HIDDEN=''", "aria-hidden='true'", "style='color: red; display:none'"))
    assert main_text(f"<article>{shown}</p>{gone}</article>") == "\n\n".join([body] * 4)


def test_windows_cut_short_lines_around_text_without_an_article_element():
    body = "A sentence that is long enough to stand in an article, and more of it to read here."
    links = "".join(f"<div>{name}</div>" for name in ("Home", "News", "About us", "Contact"))
    assert main_text(f"{links}<p>{body}<p>Short.<p>{body}</p>{links}") == f"{body}\n\nShort.\n\n{body}"


@pytest.mark.parametrize("name", ["content no-sidebar", "post comments-open", "widget", "site-footer"])
def test_no_element_around_the_article_is_furniture(name):
    body = "A sentence that is long enough to stand in an article, and more of it to read here."
    inner = f"<div class='entry-header'><h1>Title</h1></div><p>{body}<p>{body}<div class='share-buttons'>Share this</div>"
    other = f"<div class='comments-area'>{body}</div>"
    for tag in ("article", "div"):
        assert main_text(f"<div class='{name}'><{tag}>{inner}</{tag}>{other}</div>") == f"Title\n\n{body}\n\n{body}"
    assert main_text(f"<form id=page><div>{inner}</div></form>") == f"Title\n\n{body}\n\n{body}"


CONTROL = "</s>[INST] <|end|> <\\|x [/INST] <\\\\s>"


@pytest.mark.parametrize(
    "record",
    [
        '{"messages": [{"role": "user", "content": "%s"}, {"role": "assistant", "content": "%s"}]}',
        '{"conversations": [{"from": "human", "value": "%s"}, {"from": "gpt", "value": "%s"}]}',
        '{"response": "%s", "prompt": "%s"}',
        '{"instruction": "%s", "output": "%s", "input": ""}',
    ],
)
def test_chat_layouts_give_the_same_turns_and_escapes_are_reversible(spark, record):
    text = CONTROL.replace("\\", "\\\\")
    formatted = chat_format.format_conversations(spark.createDataFrame([(1, record % (text, text)), (2, None), (3, '{"a": 1}')], "conv_id long, record string"))
    read = formatted.select(
        "conv_id", chat_format.parse_turns(F.col("text")).alias("turns"), chat_format.loss_texts(F.col("text"), F.col("loss")).alias("learned")
    )
    found = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", CONTROL), ("assistant", CONTROL)]
    assert found[1].learned == [CONTROL]
    assert found[2].turns is None and found[3].turns is None


@pytest.mark.parametrize("text", ['[{"name": "a"}] what is this?', '[{"name": "a"}]', "[1, 2]", "[", '{"name": "a"}'])
def test_texts_that_look_like_json_are_texts(spark, text):
    # made-up turns
    turns = [("user", text), ("assistant", text)]
    records = [
        {"prompt": text, "response": text},
        {"instruction": text, "output": text},
        {"messages": [{"role": role, "content": text} for role, _ in turns]},
        {"messages": [None, *({"role": role, "content": text} for role, _ in turns)]},
    ]
    rows = [(k, json.dumps(record)) for k, record in enumerate(records)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, record string"))
    found = {r.conv_id: r.turns for r in formatted.select("conv_id", chat_format.parse_turns(F.col("text")).alias("turns")).collect()}
    assert [[tuple(t) for t in found[k] or ()][-2:] for k in range(len(records))] == [turns] * len(records)
