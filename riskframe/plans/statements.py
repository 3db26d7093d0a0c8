"""Jobs over scanned and digital statement pages, their annotations and word boxes,
and over the job-code corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import documents as Dz
from riskframe.tables import read_table

PAGE_KEYS = ["doc_id", "page"]
LABEL, RECT = 2, 4


def _pages(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Statement pages, one row per (doc_id, page)."""
    return read_table(spark, data_dir, "statement_pages", cols).dropDuplicates(PAGE_KEYS)


def _annotations(spark: SparkSession, data_dir: str, kind: int) -> DataFrame:
    a = read_table(spark, data_dir, "page_annotations", ["doc_id", "page", "seq", "type", "rect", "content"])
    return a.filter(F.col("type") == kind).select(*PAGE_KEYS, "seq", F.col("rect").alias("box"), "content") \
        .dropDuplicates([*PAGE_KEYS, "seq"])


def rotated_word_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word boxes mapped onto their page's rotation."""
    words = read_table(spark, data_dir, "page_words", ["doc_id", "page", "word_no", "box"])
    pages = _pages(spark, data_dir, ["doc_id", "page", "width", "height", "rotation"])
    j = words.join(pages, PAGE_KEYS, "left")
    r = Dz.rotate_box(F.col("box"), F.col("rotation"), F.col("width"), F.col("height"))
    return j.select("doc_id", "page", "word_no", r["x0"].alias("x0"), r["y0"].alias("y0"),
                    r["x1"].alias("x1"), r["y1"].alias("y1"))


ROTATED_WORD_BOXES_SQL = """
WITH p AS (SELECT DISTINCT ON (doc_id, page) doc_id, page, width AS w, height AS h, rotation FROM statement_pages),
j AS (SELECT w.doc_id, w.page, w.word_no, w.box, p.w, p.h, p.rotation FROM page_words w
      LEFT JOIN p ON p.doc_id = w.doc_id AND p.page = w.page)
SELECT doc_id, page, word_no,
  CASE rotation WHEN 90 THEN w - box.y1 WHEN 180 THEN w - box.x1 WHEN 270 THEN box.y0 ELSE box.x0 END AS x0,
  CASE rotation WHEN 90 THEN box.x0 WHEN 180 THEN h - box.y1 WHEN 270 THEN h - box.x1 ELSE box.y0 END AS y0,
  CASE rotation WHEN 90 THEN w - box.y0 WHEN 180 THEN w - box.x0 WHEN 270 THEN box.y1 ELSE box.x1 END AS x1,
  CASE rotation WHEN 90 THEN box.x1 WHEN 180 THEN h - box.y0 WHEN 270 THEN h - box.x0 ELSE box.y1 END AS y1
FROM j
"""


def nearest_label_boxes(spark: SparkSession, data_dir: str, tol: float = 10.0) -> DataFrame:
    """For each free-text label, the closest edge-aligned rectangle on its page."""
    labels = _annotations(spark, data_dir, LABEL)
    rects = _annotations(spark, data_dir, RECT)
    pairs = Dz.aligned_pairs(labels, rects, PAGE_KEYS, tol)
    lb, rb = F.col("label_box"), F.col("rect_box")
    dx = (lb["x0"] + lb["x1"]) / 2 - (rb["x0"] + rb["x1"]) / 2
    dy = (lb["y0"] + lb["y1"]) / 2 - (rb["y0"] + rb["y1"]) / 2
    dist = F.sqrt(dx * dx + dy * dy)
    best = pairs.withColumn("distance", dist).groupBy(*PAGE_KEYS, "label_seq").agg(
        F.min(F.struct("distance", "rect_seq")).alias("_b"))
    text = labels.select(*PAGE_KEYS, F.col("seq").alias("label_seq"), F.col("content").alias("label"))
    return best.join(text, [*PAGE_KEYS, "label_seq"]).select(
        *PAGE_KEYS, "label_seq", "label", F.col("_b.rect_seq").alias("rect_seq"), F.col("_b.distance").alias("distance"))


_ANNOT_SQL = """
a AS (SELECT DISTINCT ON (doc_id, page, seq) doc_id, page, seq, type, rect, content FROM page_annotations),
l AS (SELECT * FROM a WHERE type = 2), r AS (SELECT * FROM a WHERE type = 4)"""

NEAREST_LABEL_BOXES_SQL = f"""
WITH {_ANNOT_SQL},
p AS (SELECT l.doc_id, l.page, l.seq AS label_seq, l.content AS label, r.seq AS rect_seq,
        sqrt(power((l.rect.x0 + l.rect.x1) / 2 - (r.rect.x0 + r.rect.x1) / 2, 2)
           + power((l.rect.y0 + l.rect.y1) / 2 - (r.rect.y0 + r.rect.y1) / 2, 2)) AS distance
      FROM l JOIN r ON l.doc_id = r.doc_id AND l.page = r.page
      WHERE abs(l.rect.y0 - r.rect.y0) <= 10 OR abs(l.rect.y1 - r.rect.y1) <= 10
         OR abs(l.rect.x0 - r.rect.x0) <= 10 OR abs(l.rect.x1 - r.rect.x1) <= 10)
SELECT doc_id, page, label_seq, label, rect_seq, distance FROM p
QUALIFY row_number() OVER (PARTITION BY doc_id, page, label_seq ORDER BY distance, rect_seq) = 1
"""


def aligned_label_boxes(spark: SparkSession, data_dir: str, tol: float = 10.0) -> DataFrame:
    """Every aligned label and rectangle pair, skipping rectangles that overlap a label."""
    labels = _annotations(spark, data_dir, LABEL)
    rects = _annotations(spark, data_dir, RECT)
    covered = Dz.overlapping_pairs(rects, labels, PAGE_KEYS).select(*PAGE_KEYS, F.col("a_seq").alias("seq")).distinct()
    free = rects.join(covered, [*PAGE_KEYS, "seq"], "left_anti")
    pairs = Dz.aligned_pairs(labels, free, PAGE_KEYS, tol)
    text = labels.select(*PAGE_KEYS, F.col("seq").alias("label_seq"), F.col("content").alias("label"))
    return pairs.join(text, [*PAGE_KEYS, "label_seq"]).select(*PAGE_KEYS, "rect_seq", "label_seq", "label")


ALIGNED_LABEL_BOXES_SQL = f"""
WITH {_ANNOT_SQL},
f AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM l WHERE l.doc_id = r.doc_id AND l.page = r.page
          AND least(l.rect.x1, r.rect.x1) > greatest(l.rect.x0, r.rect.x0)
          AND least(l.rect.y1, r.rect.y1) > greatest(l.rect.y0, r.rect.y0)))
SELECT l.doc_id, l.page, f.seq AS rect_seq, l.seq AS label_seq, l.content AS label
FROM l JOIN f ON l.doc_id = f.doc_id AND l.page = f.page
WHERE abs(l.rect.y0 - f.rect.y0) <= 10 OR abs(l.rect.y1 - f.rect.y1) <= 10
   OR abs(l.rect.x0 - f.rect.x0) <= 10 OR abs(l.rect.x1 - f.rect.x1) <= 10
"""


def rectangle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text inside each rectangle from digital words, falling back to OCR words."""
    rects = _annotations(spark, data_dir, RECT)
    words = read_table(spark, data_dir, "page_words", ["doc_id", "page", "word_no", "word", "box", "source"]) \
        .dropDuplicates([*PAGE_KEYS, "word_no"])
    inside = Dz.words_inside(rects, words, PAGE_KEYS)
    w = F.struct("word_no", "word")
    per_rect = inside.groupBy(*PAGE_KEYS, "rect_seq").agg(
        F.collect_list(F.when(F.col("source") == "pdf", w)).alias("_pdf"),
        F.collect_list(F.when(F.col("source") == "ocr", w)).alias("_ocr"))
    text = F.when(F.size("_pdf") > 0, Dz.join_words(F.col("_pdf"))) \
        .when(F.size("_ocr") > 0, Dz.join_words(F.col("_ocr")))
    found = per_rect.select(*PAGE_KEYS, "rect_seq", text.alias("text"))
    return rects.select(*PAGE_KEYS, F.col("seq").alias("rect_seq")) \
        .join(found, [*PAGE_KEYS, "rect_seq"], "left").select(*PAGE_KEYS, F.col("rect_seq").alias("seq"), "text")


RECTANGLE_TEXTS_SQL = f"""
WITH {_ANNOT_SQL},
w AS (SELECT DISTINCT ON (doc_id, page, word_no) * FROM page_words),
i AS (SELECT r.doc_id, r.page, r.seq, w.word_no, w.word, w.source FROM r JOIN w
      ON w.doc_id = r.doc_id AND w.page = r.page AND w.box.x0 >= r.rect.x0 AND w.box.y0 >= r.rect.y0
         AND w.box.x1 <= r.rect.x1 AND w.box.y1 <= r.rect.y1)
SELECT r.doc_id, r.page, r.seq,
  coalesce((SELECT string_agg(word, ' ' ORDER BY word_no) FROM i
            WHERE i.doc_id = r.doc_id AND i.page = r.page AND i.seq = r.seq AND source = 'pdf'),
           (SELECT string_agg(word, ' ' ORDER BY word_no) FROM i
            WHERE i.doc_id = r.doc_id AND i.page = r.page AND i.seq = r.seq AND source = 'ocr')) AS text
FROM r
"""


def assembled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's full text from its pages in order, OCR text standing in for image pages."""
    pages = _pages(spark, data_dir, ["doc_id", "page", "text", "ocr_text"])
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    block = F.when(has_text, F.concat(F.lit("Page "), F.col("page").cast("string"), F.lit(" (Text):\n"),
                                      F.col("text"), F.lit("\n\n"))) \
        .otherwise(F.concat(F.lit("Page "), F.col("page").cast("string"), F.lit(" (OCR from Image):\n"),
                            F.coalesce(F.col("ocr_text"), F.lit("")), F.lit("\n\n")))
    per_doc = pages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("page", block.alias("b")))).alias("_p"))
    return per_doc.select("doc_id", F.array_join(F.transform("_p", lambda s: s["b"]), "").alias("full_text"))


ASSEMBLED_DOCUMENTS_SQL = """
WITH p AS (SELECT DISTINCT ON (doc_id, page) * FROM statement_pages)
SELECT doc_id, string_agg(CASE WHEN regexp_matches(coalesce(text, ''), '\\S')
                               THEN 'Page ' || page || ' (Text):' || chr(10) || text || chr(10) || chr(10)
                               ELSE 'Page ' || page || ' (OCR from Image):' || chr(10) || coalesce(ocr_text, '')
                                    || chr(10) || chr(10) END, '' ORDER BY page) AS full_text
FROM p GROUP BY doc_id
"""

SEARCH_TERMS = ["mar", "qui", ",0"]


def located_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first word containing each search term on each page, with its box."""
    words = read_table(spark, data_dir, "page_words", ["doc_id", "page", "word_no", "word", "box"])
    terms = F.explode(F.array(*[F.lit(t) for t in SEARCH_TERMS])).alias("term")
    hits = words.select("*", terms).filter(F.col("word").contains(F.col("term")))
    best = hits.groupBy(*PAGE_KEYS, "term").agg(F.min(F.struct("word_no", "word", "box")).alias("_w"))
    return best.select(*PAGE_KEYS, "term", "_w.word_no", "_w.word", "_w.box.x0", "_w.box.y0", "_w.box.x1", "_w.box.y1")


LOCATED_TERMS_SQL = f"""
WITH t AS (SELECT unnest([{", ".join(f"'{t}'" for t in SEARCH_TERMS)}]) AS term)
SELECT doc_id, page, term, word_no, word, box.x0, box.y0, box.x1, box.y1
FROM page_words, t WHERE contains(word, term)
QUALIFY row_number() OVER (PARTITION BY doc_id, page, term ORDER BY word_no) = 1
"""

EDGE = "\n"


def ocr_spelling_fixes(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Replace out-of-vocabulary OCR tokens with the word most often seen in the same context.

    The vocabulary and the (left, token, right) context counts come from the
    digital text of all pages; a page edge is its own neighbour marker.
    """
    pages = _pages(spark, data_dir, ["doc_id", "page", "text", "ocr_text"])

    def contexts(col: str) -> DataFrame:
        t = Dz.tokens(F.col(col))
        exploded = pages.select(*PAGE_KEYS, t.alias("_t")).select(*PAGE_KEYS, "_t", F.posexplode("_t").alias("pos", "tok"))
        left = F.coalesce(F.get(F.col("_t"), F.col("pos") - 1), F.lit(EDGE))
        right = F.coalesce(F.get(F.col("_t"), F.col("pos") + 1), F.lit(EDGE))
        return exploded.select(*PAGE_KEYS, F.col("pos").cast("int").alias("token_no"), "tok",
                               left.alias("left"), right.alias("right"))

    text = contexts("text")
    vocab = text.groupBy("tok").count().filter(F.col("count") >= min_count).select("tok")
    seen = text.join(vocab, "tok", "left_semi").groupBy("left", "right", "tok").count()
    best = seen.groupBy("left", "right").agg(F.min(F.struct((-F.col("count")).alias("k"), "tok")).alias("_b")) \
        .select("left", "right", F.col("_b.tok").alias("replacement"))
    ocr = contexts("ocr_text").join(vocab, "tok", "left_anti")
    return ocr.join(best, ["left", "right"]).select(*PAGE_KEYS, "token_no", F.col("tok").alias("original"),
                                                    "replacement")


OCR_SPELLING_FIXES_SQL = """
WITH p AS (SELECT DISTINCT ON (doc_id, page) * FROM statement_pages),
tt AS (SELECT doc_id, page, list_filter(string_split_regex(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '\\s+'),
                                        lambda x: x <> '') AS t FROM p),
tc AS (SELECT doc_id, page, t[i] AS tok, coalesce(t[i - 1], chr(10)) AS l,
              CASE WHEN i < len(t) THEN t[i + 1] ELSE chr(10) END AS r
       FROM tt, range(1, len(t) + 1) g(i)),
v AS (SELECT tok FROM tc GROUP BY tok HAVING count(*) >= 5),
s AS (SELECT l, r, tok, count(*) AS n FROM tc WHERE tok IN (SELECT tok FROM v) GROUP BY 1, 2, 3),
b AS (SELECT l, r, tok AS replacement FROM s QUALIFY row_number() OVER (PARTITION BY l, r ORDER BY n DESC, tok) = 1),
ot AS (SELECT doc_id, page, list_filter(string_split_regex(regexp_replace(ocr_text, '^\\s+|\\s+$', '', 'g'), '\\s+'),
                                        lambda x: x <> '') AS t FROM p),
oc AS (SELECT doc_id, page, CAST(i - 1 AS INTEGER) AS token_no, t[i] AS tok,
              CASE WHEN i > 1 THEN t[i - 1] ELSE chr(10) END AS l,
              CASE WHEN i < len(t) THEN t[i + 1] ELSE chr(10) END AS r
       FROM ot, range(1, len(t) + 1) g(i))
SELECT oc.doc_id, oc.page, oc.token_no, oc.tok AS original, b.replacement
FROM oc JOIN b ON b.l = oc.l AND b.r = oc.r WHERE oc.tok NOT IN (SELECT tok FROM v)
"""


# ---------------------------------------------------------------- code corpus

REF_PATTERN = r"(?i)\b(?:from|join)\s+([A-Za-z0-9_.]+)"
TABLE_CALL_PATTERN = r"""spark\.table\(\s*['"]([A-Za-z0-9_.]+)['"]\s*\)"""
CTE_PATTERN = r"(?i)(?:\bwith|,)\s*([A-Za-z0-9_.]+)\s+as\b"
IMPORT_LINE = r"^\s*(import\b|from\s+\S+\s+import\b)"


def _strip_block_comments(content: F.Column) -> F.Column:
    """Remove /* ... */ comments but keep their line breaks, so line numbers stay put."""
    parts = F.split(content, r"/\*")

    def clean(part, i):
        end = F.instr(part, "*/")
        comment_only = F.regexp_replace(part, "[^\n]", "")
        closed = F.concat(F.regexp_replace(F.substr(part, F.lit(1), end - 1), "[^\n]", ""),
                          F.substr(part, end + 2))
        return F.when(i == 0, part).when(end == 0, comment_only).otherwise(closed)

    return F.array_join(F.transform(parts, clean), "")


def table_references(files: DataFrame) -> DataFrame:
    """Tables each file reads or writes, by line, skipping comments, imports and CTE names."""
    clean = files.select("file_id", "repo", "path",
                         _strip_block_comments(F.regexp_replace("content", "\r", "")).alias("_c"))
    lines = clean.select("file_id", "repo", "path", "_c", F.posexplode(F.split("_c", "\n")).alias("pos", "line"))
    lines = lines.select("file_id", "repo", "path", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("line", r"(--|#).*$", "").alias("line"))
    lines = lines.filter(~F.col("line").rlike(IMPORT_LINE))
    refs = F.concat(F.regexp_extract_all("line", F.lit(REF_PATTERN), 1),
                    F.regexp_extract_all("line", F.lit(TABLE_CALL_PATTERN), 1))
    found = lines.select("file_id", "repo", "path", "line_no", F.explode(refs).alias("t")) \
        .select("file_id", "repo", "path", "line_no", F.lower("t").alias("table_name"))
    no_line_comments = F.regexp_replace("_c", r"(--|#)[^\n]*", "")
    ctes = clean.select("file_id", F.explode(F.regexp_extract_all(no_line_comments, F.lit(CTE_PATTERN), 1)).alias("c")) \
        .select("file_id", F.lower("c").alias("table_name")).distinct()
    return found.join(ctes, ["file_id", "table_name"], "left_anti").distinct() \
        .select("file_id", "repo", "path", "line_no", "table_name")


def code_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table references mined from the job-code corpus."""
    return table_references(read_table(spark, data_dir, "code_files", ["file_id", "repo", "path", "content"]))


CODE_TABLE_REFERENCES_SQL = r"""
WITH f AS (SELECT file_id, repo, path, string_split(replace(content, chr(13), ''), '/*') AS p FROM code_files),
cl AS (SELECT file_id, repo, path,
         array_to_string(list_transform(p, lambda x, i: CASE
           WHEN i = 1 THEN x
           WHEN strpos(x, '*/') = 0 THEN regexp_replace(x, '[^\n]', '', 'g')
           ELSE regexp_replace(x[1:strpos(x, '*/') - 1], '[^\n]', '', 'g') || x[strpos(x, '*/') + 2:] END), '')
           AS c
       FROM f),
sp AS (SELECT *, string_split(c, chr(10)) AS s FROM cl),
ln AS (SELECT file_id, repo, path, CAST(i AS INTEGER) AS line_no, regexp_replace(s[i], '(--|#).*$', '') AS line
       FROM sp, range(1, len(s) + 1) g(i)),
kept AS (SELECT * FROM ln WHERE NOT regexp_matches(line, '^\s*(import\b|from\s+\S+\s+import\b)')),
refs AS (SELECT file_id, repo, path, line_no,
           unnest(list_concat(regexp_extract_all(line, '(?i)\b(?:from|join)\s+([A-Za-z0-9_.]+)', 1),
                              regexp_extract_all(line, 'spark\.table\(\s*[''"]([A-Za-z0-9_.]+)[''"]\s*\)', 1))) AS t
         FROM kept),
ctes AS (SELECT DISTINCT file_id, lower(unnest(regexp_extract_all(regexp_replace(c, '(--|#)[^\n]*', '', 'g'),
                                     '(?i)(?:\bwith|,)\s*([A-Za-z0-9_.]+)\s+as\b', 1))) AS name FROM cl)
SELECT DISTINCT r.file_id, r.repo, r.path, r.line_no, lower(r.t) AS table_name FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM ctes WHERE ctes.file_id = r.file_id AND ctes.name = lower(r.t))
"""


def recent_table_usage(spark: SparkSession, data_dir: str, since: str = "2024-01-01",
                       endings: tuple[str, ...] = (".sql", ".py"), site: str = "https://code.example") -> DataFrame:
    """Tables that recently changed code still uses, with a link to every line, before one is moved or dropped."""
    files = read_table(spark, data_dir, "code_files", ["file_id", "repo", "path", "committed_at", "content"])
    wanted = F.lit(False)
    for ending in endings:
        wanted |= F.col("path").endswith(ending)
    files = files.filter(wanted & (F.col("committed_at") >= F.lit(since).cast("timestamp_ntz")))
    link = F.concat(F.lit(site + "/"), "repo", F.lit("/blob/main/"), "path", F.lit("#L"), "line_no")
    return (table_references(files).join(files.select("file_id", "committed_at"), "file_id")
            .groupBy("table_name").agg(F.count_distinct("file_id").alias("files"), F.count_distinct("repo").alias("repos"),
                                       F.max("committed_at").alias("last_committed_at"),
                                       F.sort_array(F.collect_set(link)).alias("links")))


RECENT_TABLE_USAGE_SQL = "WITH found AS (" + CODE_TABLE_REFERENCES_SQL + """)
SELECT table_name, count(DISTINCT file_id) AS files, count(DISTINCT f.repo) AS repos, max(committed_at) AS last_committed_at,
  list_sort(list(DISTINCT 'https://code.example/' || f.repo || '/blob/main/' || f.path || '#L' || line_no)) AS links
FROM found JOIN code_files f USING (file_id)
WHERE committed_at >= TIMESTAMP '2024-01-01' AND (ends_with(f.path, '.sql') OR ends_with(f.path, '.py'))
GROUP BY 1
"""


def labelled_field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form fields: each label with the text inside the rectangle it belongs to."""
    texts = rectangle_texts(spark, data_dir).select(*PAGE_KEYS, F.col("seq").alias("rect_seq"), F.col("text").alias("value"))
    return nearest_label_boxes(spark, data_dir).join(texts, [*PAGE_KEYS, "rect_seq"]).select(
        *PAGE_KEYS, "label_seq", F.coalesce("label", F.lit("No Label Content")).alias("label"), "value")


LABELLED_FIELD_TEXT_SQL = f"""
SELECT doc_id, page, label_seq, coalesce(label, 'No Label Content') AS label, text AS value
FROM ({NEAREST_LABEL_BOXES_SQL}) n JOIN (SELECT doc_id, page, seq AS rect_seq, text FROM ({RECTANGLE_TEXTS_SQL})) t
  USING (doc_id, page, rect_seq)
"""
