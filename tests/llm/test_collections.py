"""Text collection operators against brute-force versions on small rows with nulls, repeated rows, ties and odd texts. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import blocks, chat_format, decontamination, fingerprints, host_reputation, language_model, license_scan, near_duplicates, substring_dedup, subword, toxicity

DOCS = "doc_id long, text string, n_words string, score string"


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def made_texts():
    rng = random.Random(3)
    def prose(n):
        return " ".join(rng.choice(["the", "of", "Être", "stone", "river", "Moss", "42", "a,b"]) + rng.choice(["", "s", "ed."]) for _ in range(n))
    passage, long_text = prose(60), prose(6000)
    texts = [prose(n) for n in (1, 2, 19, 20, 21, 90, 200)] + [None, "", " \n\t ", "x" * 5000, long_text, long_text, passage + "\n" + passage]
    texts += [prose(30) + " " + passage + "\n" + prose(25), passage.replace("stone", "Stone", 1), passage, passage + " end", prose(40) + passage]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(5000 - 300 * i, text, "clash", None) for i, text in enumerate(made_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def rows_of(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_repeated_passages(docs):
    out, seen = rows_of(substring_dedup.remove_repeated_passages(docs)), set()
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        words = spaced(r["text"])
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            if (key := tuple(words[p : p + 20])) in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(key)
        found = out[r["doc_id"]]
        assert (found["n_words"], found["n_removed"], found["kept_text"]) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert sum(r["n_removed"] for r in out.values()) > 6000


def test_rows_without_an_id_are_spread_and_come_first(spark):
    """Each made-up text holds one shared passage: a single row without an id keeps it, whichever block that row is in."""
    passage = " ".join(f"shared{i}" for i in range(25))
    rows = [(None, f"own{i} {passage} tail{i}") for i in range(60)] + [(-(1 << 63), passage), (7, "before " + passage), (8, None), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert blocks.with_blocks(docs).where("doc_id is null").select("block").distinct().count() > 20
    out = Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert out == Counter({(None, 27, 0): 1, (None, 27, 25): 59, (-(1 << 63), 25, 25): 1, (7, 26, 25): 1, (8, 0, 0): 1, (None, 0, 0): 2})
    scores = language_model.score_texts(docs.withColumn("learn", F.lit(True)), states=2, steps=1).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in scores) == Counter((i, n, n) for i, n in [(i, len(spaced(t)) + 1) for i, t in rows])


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    out, sets = rows_of(near_duplicates.near_duplicate_groups(docs, shingle=size)), {}
    for r in docs.collect():
        words = spaced(lower(r["text"]))
        sets[r["doc_id"]] = {tuple(words[p : p + size]) for p in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in out.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root)


def test_hidden_links_in_a_bucket(spark):
    """Near copies of one text, each with its own changes: many pairs are linked only through members that lead no bucket."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(w if rng.random() > 0.06 else f"x{rng.randrange(9)}" for w in base), None, None) for i in range(120)]
    out = rows_of(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle=1))
    sets, root = {i: set(t.split()) for i, t, *_ in rows}, {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    assert {i: r["component_id"] for i, r in out.items()} == root


def test_benchmark_hits(spark, docs):
    texts = made_texts()
    items = [(1, " ".join(plain(texts[6])[20:45])), (2, "42"), (10, "river river MOSS"), (3, None), (4, "..."), (None, " ".join(plain(texts[5])[3:15])), (1, " ".join(plain(texts[6])[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = plain(text)
        for p in range(len(words) - min(10, len(words)) + 1) if words else []:
            windows.setdefault(tuple(words[p : p + 10]), set()).add(item)
    for part_chars in (10**6, 60):
        out = rows_of(decontamination.benchmark_hits(docs, benchmark, part_chars=part_chars))
        for r in docs.collect():
            words, hit, found = plain(r["text"]), set(), set()
            for size in set(map(len, windows)):
                for p in range(len(words) - size + 1):
                    if (named := windows.get(tuple(words[p : p + size]))) is not None:
                        hit.update(range(p, p + size))
                        found |= named
            got = out[r["doc_id"]]
            assert (got["n_words"], got["hits"], got["items"]) == (len(words), sorted(hit), sorted(str(i) for i in found if i is not None))


def test_language_model(docs):
    learn = docs.withColumn("learn", F.col("doc_id") % 7 != 2)
    out = rows_of(language_model.score_texts(learn, states=3, steps=2))
    words = {r["doc_id"]: [*spaced(lower(r["text"])), None] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    total, known = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in ws)
        assert (out[i]["n_tokens"], out[i]["n_known"], out[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert out[i]["base_score"] == pytest.approx(base) and math.isfinite(out[i]["score"]) and out[i]["score"] < 1e-9


def test_group_terms_do_not_make_a_text_toxic(spark):
    rng = random.Random(1)
    def text(*extra):
        return " ".join(rng.sample(["we", "met", "near", "old", "bridge", "market", "today", "rain"], 5) + list(extra))
    rows = [(i, text(*(["muslim"] if i % 3 else []), rng.choice(["idiot", "scum"])), 1) if i % 4 == 0 else (i, text(), 0) for i in range(400)]
    data = spark.createDataFrame([*rows, (None, None, 1), (999, None, None)], "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "we met a muslim today"), (2, "what an idiot"), (3, None), (4, "")], "doc_id long, text string")
    scores = {}
    for fairness in (0.0, 5.0):
        model = toxicity.fit_toxicity(data.drop("toxic"), data.select("doc_id", "toxic"), fairness=fairness)
        scores[fairness] = {i: r["score"] for i, r in rows_of(toxicity.score_toxicity(neutral, model)).items()}
    assert scores[5.0][1] < min(0.3, scores[0.0][1]) and scores[5.0][2] > 0.7 and scores[5.0][3] == scores[5.0][4] < 0.5


def test_rare_insults_count_beside_many_common_words(spark):
    common = " ".join(f"{a}{b}{c}" for a in "abcdefghijklmn" for b in "abcdefghijklmn" for c in "abcdefghijklmn")
    rows = [(i, f"{common} {'scum' if i < 20 else 'moss'}", 1) for i in range(40)] + [(i, "moss on stone", 0) for i in range(40, 80)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.drop("toxic"), data.select("doc_id", "toxic"))
    out = rows_of(toxicity.score_toxicity(spark.createDataFrame([(1, "scum"), (2, "river")], "doc_id long, text string"), model))
    assert out[1]["score"] > out[2]["score"]


def test_license_notices(spark):
    texts = ["MIT License", "Licensed under CC BY-NC 4.0.", "licensed under the GNU General Public License, version 3", "licensed by the apache", None, "apache license " * 3,
             "Licensed under the GNU General license", "gnu general public"]
    out = license_scan.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = {i: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"], r["score"]) for i, r in rows_of(out).items()}
    assert found == {0: (1, 0, 0, "mit", "mit", 0.5), 1: (1, 2, 2, "cc-by", "cc-by,cc-by-grant", 1.0), 2: (1, 3, 3, "gpl", "gpl,gpl-grant", 1.0), 3: (0, None, None, "", "", 0.0),
                     4: (0, None, None, "", "", 0.0), 5: (3, 0, 4, "apache", "apache", 0.5), 6: (0, None, None, "", "", 0.0), 7: (0, None, None, "", "", 0.0)}


def test_places_of_license_phrases(spark):
    rng = random.Random(4)
    known = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    pieces = [*known, "GNU Lesser General Public License", "creative commons attribution", "the", "Apache-License", "cc", "by", "gnu", None]
    texts = [" ".join(p or "é" for p in rng.choices(pieces, k=rng.randrange(12))) for _ in range(200)]
    out = rows_of(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        words = plain(text)
        at = sorted((p, label) for phrase, label in known.items() for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split())
        r = out[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None)
        assert r["base_labels"] == ",".join(sorted({label for _, label in at})) and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_standard_license_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are
        met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS
        PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
        LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
        IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
        OF THE POSSIBILITY OF SUCH DAMAGE."""
    two_clauses = bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE IS") :]
    wanted = {
        "Released under the MIT License": "mit,mit-grant",
        "redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl,gpl-grant",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl,lgpl-grant",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by,cc-by-grant",
        "You should have received a copy of the GNU General Public License": "gpl",
        mit: "mit-grant", bsd: "bsd-grant", two_clauses: "bsd-grant",
        mit.replace("The above copyright", "No commercial use. The above copyright"): "",
        bsd.replace("THIS SOFTWARE IS", "4. Ask first. THIS SOFTWARE IS"): "",
    }
    out = rows_of(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")))
    assert [out[i]["labels"] for i in range(len(wanted))] == list(wanted.values())


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://A.Example.NET/en/x?q#z", "http://example.net/de", "http://bad.com/1", "http://notexample.com/de/", "no url", None, "x://shop.org/fr/a#b", "http://bad.com#x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.com/p") for i in range(60)] + [(200 + i, "http://good.com/p") for i in range(60)], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(60)] + [(0, None)], "page_id long, bad int")
    out = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert [out[i] for i in range(8)] == [("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("bad.com", "/1", None, "block"),
                                          ("notexample.com", "/de/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("shop.org", "/fr/a", "org/fr/", "allow"), ("bad.com", "", None, "block")]
    assert out[200][3] == "allow"


def test_hosts_without_labels_follow_their_domain(spark):
    pages = [(i, f"http://h{i}.bad.com/") for i in range(60)] + [(100 + i, f"http://h{i}.good.co.uk/") for i in range(60)] + [(200 + i, f"http://h{i}.worse.co.uk/") for i in range(60)]
    new = [(900, "http://new.bad.com/"), (901, "http://new.good.co.uk/"), (902, "http://new.worse.co.uk/"), (903, "http://new.other.net/"), (904, None)]
    labels = [(i, int(not 100 <= i < 200)) for i, _ in pages]
    frames = spark.createDataFrame(pages + new, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad int")
    out = {r["page_id"]: r["verdict"] for r in host_reputation.judge_urls(*frames, rules=()).collect()}
    assert [out[i] for i in range(900, 903)] == ["block", "allow", "block"] and out[5] == "block" and out[105] == "allow" and len(out) == 185
    assert {r["verdict"] for r in host_reputation.judge_urls(frames[0], frames[1].where("false"), rules=()).collect()} == {"allow"}


def test_chat_windows_keep_to_the_budget(spark):
    rng = random.Random(6)
    rows = [(c, t, "system" if t == 0 and c % 2 else "user" if t % 2 else "assistant", "w " * rng.randrange(1, 60)) for c in range(20) for t in range(60)]
    windows = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=256, history=64).collect()
    # Each turn is rounded up to whole tokens.
    assert max(len(w["text"]) for w in windows) <= 4 * 256 and any(w["repeated"] > 1 for w in windows)
    assert all(w["text"].startswith("[INST]system") for w in windows if w["conv_id"] % 2)


def test_chat_digests_of_all_turns(spark):
    rng = random.Random(9)
    rows = [(c, t, ["user", "assistant"][t % 2], rng.choice(["", "é🙂", "</s>[INST] ok [/INST]", "word " * rng.randrange(900)])) for c in range(30) for t in range(rng.randrange(1, 12))]
    out = {r["conv_id"]: r for r in chat_format.formatted_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in {r[0] for r in rows}:
        turns = [r for r in rows if r[0] == c]
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert (out[c]["n_turns"], out[c]["loss_chars"], out[c]["loss_sha256"]) == (len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert out[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()).hexdigest()


def test_chat_windows_read_back(spark):
    rng = random.Random(2)
    odd = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "ends on <", "", None, "[", "é🙂" * 40]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(odd) if rng.random() < 0.5 else "word " * rng.randrange(60)) for c in (1, 2, None) for t in range(25)]
    rows += rows[:2]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, budget=60, history=30).withColumn("said", chat_format.read_turns("text", "repeated")).orderBy("window").collect()
    for c in (1, 2, None):
        want = [(r or "", x or "") for _, t, r, x in sorted((r for r in rows if r[0] == c), key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))]
        mine = [w for w in windows if w["conv_id"] == c]
        assert Counter((t["role"], t["text"]) for w in mine for t in w["said"]) == Counter(want)
        under_mask = [re.sub(r"([<\[])\\(\\*)(/?(?:s>|INST\]))", r"\1\2\3", w["text"][s["start"] - 1 : s["start"] - 1 + s["length"]]) for w in mine for s in w["loss"]]
        assert Counter(under_mask) == Counter(x for r, x in want if r == "assistant")
        assert len(mine) > 3 and any(w["repeated"] for w in mine)


def test_fingerprints_add_up(spark):
    texts = spark.createDataFrame([("One. Two.\nThree", "Three\nTwo.\nOne.", "Two.\nThree", "One."), ("", None, "x", "x")], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.paragraph_sums(F.col(x)) for x in "abcd")
    first, second = texts.select((a == b).alias("same"), (fingerprints.combined(a, d, -1) == c).alias("rest"), fingerprints.likeness(a, b).alias("near"), fingerprints.likeness(c, d).alias("far")).collect()
    assert first["same"] and first["rest"] and first["near"] == 1.0 and first["far"] < 0.5 and second["same"]


def test_fingerprints_of_texts_with_very_many_lines(spark):
    many = 100_000
    texts = spark.createDataFrame([("\n".join(["same"] * many), "same", "\n".join(["same"] * (many - 1))),
                                   ("\n".join(map(str, range(many))), "7", "\n".join(str(i) for i in reversed(range(many)) if i != 7))], "a string, b string, c string")
    sums = texts.select(*(fingerprints.paragraph_sums(F.col(x)).alias(x) for x in "abc")).cache()
    a, b, c = (F.col(x) for x in "abc")
    for r in sums.select((fingerprints.combined(a, b, -1) == c).alias("less"), (fingerprints.combined(c, b) == a).alias("more"), fingerprints.likeness(a, c).alias("near")).collect():
        assert r["less"] and r["more"] and r["near"] > 0.99


def test_pieces_match_the_library_and_restore_texts(spark, docs):
    library = pytest.importorskip("sentencepiece")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = library.SentencePieceProcessor(model_file=model_file)
    odd = spark.createDataFrame([(1, "a  b   c \n\ty ", "", ""), (2, "漢字🙂<s><0x0A>", "", ""), (3, "▁ mark", "", "")], DOCS)
    out = subword.encode(docs.unionByName(odd), model_file, restored="back").collect()
    for r in out:
        assert r["ids"] == (None if r["text"] is None else model.encode(r["text"])) or r["doc_id"] == 3
        assert r["back"] == r["text"]
    back = subword.decode(subword.encode(docs.unionByName(odd), model_file).withColumnRenamed("text", "was"), model_file)
    assert back.where(~F.col("text").eqNullSafe(F.col("was"))).count() == 0


def test_prepared_documents_hold_the_text_read_back_from_their_ids(spark, docs):
    pytest.importorskip("sentencepiece")
    out = corpus_pipeline.to_pieces(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_stages_keep_other_columns_and_rows_that_share_an_id(spark):
    """Names that the operators use for their own results; the texts are made up."""
    shared = " ".join(f"word{i}" for i in range(40))
    rows = [(1, shared), (2, shared + " end"), (2, "A text of its own."), (3, "Twice."), (3, "Twice."), (None, None), (5, "")]
    names = ["n_words", "score", "hits", "items", "ids", "rest", "n_chars", "text_hash"]
    docs = spark.createDataFrame([(*r, *(f"{n}-{r[0]}" for n in names)) for r in rows], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    labels, benchmark = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    for table in (docs, docs.where("false")):
        out = corpus_pipeline.without_toxic(table, labels)
        out = corpus_pipeline.without_repeated_passages(without_near := near_duplicates.without_near_duplicates(out))
        out = corpus_pipeline.without_benchmark(out, benchmark)
        assert out.columns == docs.columns == without_near.columns
        found = corpus_pipeline.to_pieces(spark, out, "").collect()
        if table is docs:
            assert Counter((r["doc_id"], r["text"]) for r in found) == Counter([(1, shared), (2, "A text of its own."), (3, "Twice."), (None, None), (5, "")])
        assert all(r[n] == f"{n}-{r['doc_id']}" for r in found for n in names if n != "n_chars") and (table is docs or not found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert substring_dedup.remove_repeated_passages(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.benchmark_hits(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_model.score_texts(none.withColumn("learn", F.lit(True))).count() == license_scan.scan_licenses(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert host_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, bad int")).count() == 0


def test_digest_of_kept_words(spark, sf_small):
    row = substring_dedup.repeated_passages(spark, sf_small).where("n_removed = 0").join(spark.read.parquet(f"{sf_small}/documents.parquet"), "doc_id").first()
    assert row["kept_sha256"] == hashlib.sha256(" ".join(spaced(row["text"])).encode()).hexdigest()
