"""Page text, personal data and fingerprints."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from adpanel.llm import main_text, merkle, personal_data


def test_article_without_what_surrounds_it():
    page = """<body><nav><a href=x>Home</a></nav><main><h1>Title</h1><div class=content><p>First &eacute; para,
      long   enough to read.<p>Second para, also long enough.</div><div class=comments><p>A reader's long comment here.</p></div></main>
      <div id=cookie-notice>We use cookies for this and that and more.</div><footer>&copy; us</footer></body>"""
    assert main_text.extract(page) == "Title\nFirst é para, long enough to read.\nSecond para, also long enough."


def test_article_in_several_containers():
    blocks = ["".join(f"<p>{word * 100}</p>" for word in words) for words in (("one ", "two ", "three "), ("four ", "five ", "six "))]
    page = "<body><div><a href=x>Home</a> <a href=y>News</a></div>" + "".join(f"<div>{b}</div>" for b in blocks) + "<div>Copyright</div></body>"
    assert [line.split()[0] for line in main_text.extract(page).split("\n")] == ["one", "two", "three", "four", "five", "six"]


def test_page_inside_a_form():
    text = "<p>" + "A sentence to read. " * 9 + "</p>"
    for start, want in (("<h1>Title</h1>", "Title\n"), ("", "")):
        page = f"<body><form id=main-form>{start}{text}<select><option>x</select><button>Send</button></form><form>Search</form></body>"
        assert main_text.extract(page) == want + ("A sentence to read. " * 9).strip()


def test_names_that_only_resemble_those_of_surrounding_parts():
    prose = "The study follows the same towns for ten years and reports what changed."
    page = f"""<body><main><h1>Title</h1><p>{prose}</p><div class=social-science><p>{prose} Again.</p></div>
      <p class=notice-period>{prose} Twice.</p><div class=comment-list><p>{prose} I disagree.</p></div>
      <div class=share-this-story><a href=a>Post</a> <a href=b>Send</a></div></main>
      <div class=ad-spring-sale><p>{prose} Buy now.</p></div></body>"""
    assert main_text.extract(page) == "\n".join(["Title", prose, f"{prose} Again.", f"{prose} Twice."])


def test_unclosed_tags_take_time_in_proportion():
    for start, end in (("<span>", "</i>"), ("<i><div>" + "<span>", "</i>"), ("<span>", "<hr>"), ("<b>", "</p>")):
        began = time.process_time()
        assert main_text.extract("<body><p>Text" + start * 50_000 + end * 50_000) == "Text"
        assert time.process_time() - began < 20  # minutes if every tag searched all open ones


def test_odd_pages():
    assert [main_text.extract(p) for p in (None, "", "plain", "<p>a<br>b", "<p>x</p><a hre", "<script>1</script>")] == ["", "", "plain", "a b", "x", ""]


def test_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(5)
    for alphabet in ("a.@1-+ 2", "0123456789 -.+"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=70))
            want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
            assert [s[:3] for s in personal_data.find_spans(text) if s[0] in patterns] == want


def test_masking_and_context():
    # A made-up bank account and numbers.
    text = "Call tel. 030 123 4567 or pay to IBAN DE89 3704 0044 0532 0130 00."
    spans = personal_data.find_spans(text)
    assert [s[0] for s in spans] == ["iban", "local_phone"]
    assert personal_data.mask_text(text, [s[:3] for s in spans]) == "Call tel. <local_phone> or pay to IBAN <iban>."
    assert personal_data.find_spans("room 030 123 4567") == []


def test_account_numbers_before_other_capitals():
    # Made-up bank accounts.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{german} BIC COBADEFFXXX", f"{german} {british}", f"{german.replace(' ', '')} 12 MAY", f"AB12 {german}"):
        found = [text[start:end] for kind, start, end, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [x for x in (german, german.replace(" ", ""), british) if x in text]


def test_fingerprints_of_edited_and_following_texts(spark, odd_docs):
    texts = [f"Paragraph {i} speaks of item {i * 7}, then of {i * 13}.\nIt ends, for once, with {i}." for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for r in merkle.compare_with_next(docs).collect():
        text, tail = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[: len(text) - tail] + texts[(r.doc_id + 1) % 40][:tail]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint != r.edited_fingerprint and r.near_next < r.near_edited < 1
    odd = merkle.compare_with_next(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert len({r.fingerprint for r in odd if r.doc_id in (9, 10)}) == 1
    assert merkle.compare_with_next(odd_docs.limit(0)).count() == 0


def test_fingerprints_lead_to_the_edit(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["river", "stone", "cloud", "paper", "seven"], k=12)) + f" {i}." for i in range(60)]
    edits = {"same": lines, "inserted": lines[:20] + ["A new line."] + lines[20:], "removed": lines[:30] + lines[31:],
             "changed": lines[:40] + ["Another line."] + lines[41:], "blank": lines[:5] + [""] + lines[5:]}
    rows = spark.createDataFrame([(k, "\n".join(lines), "\n".join(v)) for k, v in edits.items()], "edit string, old string, new string")
    rows = rows.select("edit", merkle.fingerprint(F.col("old")).alias("a"), merkle.fingerprint(F.col("new")).alias("b"))
    for r in rows.withColumn("found", merkle.changed_paragraphs(F.col("a"), F.col("b"))).collect():
        old, new = (x.split("|")[1].split(",") for x in (r.a, r.b))
        assert len(set(new) - set(old)) <= 2 < 8 < len(new)  # other sections stay as they are
        starts = [sum(len(s) // 8 - 1 for s in new[:k]) for k in range(len(new))]
        want = {"inserted": [20], "changed": [40], "blank": [5]}.get(r.edit, [])
        assert [starts[f.section] + f.paragraph for f in r.found] == want
        assert (r.a[:16] == r.b[:16]) == (r.edit == "same")


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = ["", "\n", "\n\n", " ", "a", "a ", " a", "a\n", "\na", "a b", "a\nb", "a, b", "a,b", "ab", "a  b", "A b", "\u00e9", "e\u0301"]
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "text string")
    assert rows.select(merkle.fingerprint(F.col("text"))).distinct().count() == len(texts)
