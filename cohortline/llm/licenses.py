"""License detection for files in a directory tree using only built-in DataFrame functions.

Candidate notices are extracted from anywhere in a file: every sentence, line, comment block,
paragraph and template-sized span of paragraphs containing a license keyword, plus the full text of
license files. Each distinct notice is converted to a sparse TF-IDF vector and matched to the
templates by cosine similarity, using a join on terms. A file with no recognized notice inherits
from the license file in its nearest ancestor directory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from cohortline.llm.corpus import document_key, stored, text_or_empty
from cohortline.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from cohortline.operators.joins import lookup_join
from cohortline.operators.picks import first_per_key

# SPDX value for a license that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "distributed under",
)
# Matches lines that are blank or contain only comment markers.
_PARAGRAPH_BREAK = r"\n[\s#/*;%-]*\n"
# Punctuation followed by a number, as in "v. 2.0", is not a sentence boundary.
_SENTENCE_BREAK = r"(?<=[.!?])\s++(?!\d)"
# Delimiters for lines (any newline), comment blocks (a newline not followed by a comment) and
# paragraphs (a blank line). Sentences are extracted both within a line and across wrapped lines.
_NOTICE_ENDS = (
    r"\n",
    r"\n(?![ \t]*(#|//|/?\*|--|;|%))",
    r"\n[ \t\r]*\n",
    rf"{_SENTENCE_BREAK}|\n",
    rf"{_SENTENCE_BREAK}|{_PARAGRAPH_BREAK}",
)
# Matches words and version numbers. Years are excluded because they vary across copies of a notice.
_TERM = r"\p{L}+|(?<![\d.])\d{1,2}(?:\.\d+)?(?!\d)"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.8
) -> DataFrame:
    """Return the ID, path and `license` for each row of `files` (`doc_id`, `path`, `text`).

    The result also includes `origin` (`own` or `inherited`), `license_path` (the file declaring the
    license) and `cosine` (the match similarity). These and `license` are null if no license
    applies. `templates` has `license` and `text` columns and defaults to the standard templates.

    When a file has multiple notices or a directory has multiple license files, license grants take
    precedence over "all rights reserved". Ties are broken by most terms shared with the template,
    then highest similarity, then name. An unmatched license file is reported as `NOASSERTION`,
    which is inherited in place of any license higher in the tree. Null or empty texts declare no
    license, and rows with a null path inherit none. Duplicate rows are preserved, and each counts
    toward document frequencies.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    template_lengths = templates.agg(collect_set(F.size(_extract_terms()))).first()[0]
    file_notices = stored(
        files.select(
            struct(document_key(), "path").alias("file"),
            col("path").rlike(_LICENSE_FILE).alias("governs"),
            _extract_notices(template_lengths).alias("notices"),
        )
    )
    notices = file_notices.select("file", explode("notices").alias("text"))
    notices = notices.withColumn("id", sha2("text", 256))
    matches = _match_templates(
        notices.select("id", "text").distinct(), templates, files, min_cosine
    )
    best_matches = _select_best_match(
        lookup_join(notices.drop("text"), matches, ["id"]), "file"
    ).drop("id")

    fallback_license = when(col("governs"), UNRECOGNISED)
    file_licenses = lookup_join(
        file_notices.drop("notices"), best_matches, ["file"], "left"
    ).select(
        "file.key.doc_id",
        "file.path",
        _parent_directories(col("file.path")).alias("directory"),
        "governs",
        coalesce("license", fallback_license).alias("license"),
        "cosine",
        "shared_terms",
    )
    return _with_inherited_licenses(stored(file_licenses))


def _extract_notices(template_lengths: list[int]) -> Column:
    text = text_or_empty()
    segments = concat(*(split(text, delimiter) for delimiter in _NOTICE_ENDS))
    spans = _paragraph_runs(text, template_lengths)
    notices = concat(F.filter(segments, _has_license_keyword), spans)
    inline_notices = when(_has_license_keyword(text), notices)
    full_text = when(col("path").rlike(_LICENSE_FILE), array(text))
    return array_distinct(flatten(array_compact(array(inline_notices, full_text))))


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){'|'.join(_LICENSE_KEYWORDS)}")


def _paragraph_runs(text: Column, lengths: list[int]) -> Column:
    """Return paragraph spans with a license keyword whose term counts are closest to `lengths`.

    A span is built for each starting paragraph and target length, so a copy of a template is found
    regardless of how many paragraphs it is split into.
    """
    max_length = max(lengths, default=0)

    def annotate_paragraph(paragraph: Column) -> Column:
        size = regexp_count(lower(paragraph), lit(_TERM)).alias("size")
        has_keyword = _has_license_keyword(paragraph).alias("speaks")
        return struct(paragraph.alias("text"), size, has_keyword)

    def append_midpoint(acc: Column, size: Column) -> Column:
        midpoints = array_append(acc["middles"], acc["total"] + size / 2)
        updated = struct(
            (acc["total"] + size).alias("total"), midpoints.alias("middles")
        )
        return when(acc["total"] < max_length, updated).otherwise(acc)

    def to_paragraph_counts(acc: Column) -> Column:
        def count_within(length: Column) -> Column:
            return F.size(F.filter(acc["middles"], lambda midpoint: midpoint <= length))

        return array_distinct(transform(lit(lengths).cast("array<int>"), count_within))

    def build_prefix_spans(window: Column) -> Column:
        empty_midpoints = array().cast("array<double>")
        initial = struct(lit(0).alias("total"), empty_midpoints.alias("middles"))
        counts = aggregate(
            window["size"], initial, append_midpoint, to_paragraph_counts
        )
        first_keyword_pos = array_position(window["speaks"], True)
        valid_counts = F.filter(counts, lambda n: n >= first_keyword_pos)
        spans = transform(
            valid_counts, lambda n: array_join(F.slice(window["text"], 1, n), "\n\n")
        )
        return when(first_keyword_pos > 0, spans).otherwise(array())

    def build_spans(paragraphs: Column) -> Column:
        def build_spans_at(_: Column, index: Column) -> Column:
            return _evaluate_once(
                F.slice(paragraphs, index + 1, max_length), build_prefix_spans
            )

        return flatten(transform(paragraphs, build_spans_at))

    paragraphs = transform(split(text, _PARAGRAPH_BREAK), annotate_paragraph)
    return _evaluate_once(
        F.filter(paragraphs, lambda paragraph: paragraph["size"] > 0), build_spans
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return the array `func(value)`, evaluating `value` only once even if `func` reuses it."""
    return flatten(transform(array(value), func))


def _extract_terms() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_TERM), 0)


def _match_templates(
    notices: DataFrame, templates: DataFrame, files: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `license`, its `cosine` and `shared_terms` for each matched notice `id`."""
    distinct_templates = templates.select("license", "text").dropna().distinct()
    combined = notices.unionByName(distinct_templates, allowMissingColumns=True)
    texts = stored(combined.withColumn("number", monotonically_increasing_id()))
    vectors = _compute_tfidf_vectors(texts, files)
    notice_vectors = vectors.filter(col("license").isNull()).drop("license")
    template_vectors = stored(vectors.filter(col("license").isNotNull()))
    template_vectors = template_vectors.withColumnsRenamed(
        {"number": "template", "weight": "template_weight"}
    )
    by_pair = notice_vectors.join(template_vectors, "term").groupBy(
        "number", "template", "license"
    )
    # Round so that the cosine similarity does not depend on Spark's summation order.
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9)
    scored = by_pair.agg(cosine.alias("cosine"), count("*").alias("shared_terms"))
    order = [desc("cosine"), asc("license"), desc("shared_terms")]
    best_matches = first_per_key(
        scored.filter(col("cosine") >= min_cosine), ["number"], order
    )
    return stored(
        best_matches.join(texts.select("number", "id"), "number").drop(
            "number", "template"
        )
    )


def _compute_tfidf_vectors(texts: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each `term`'s L2-normalized `weight`: (1 + ln tf) * smoothed IDF over all `files`."""
    file_terms = files.select(explode(array_distinct(_extract_terms())).alias("term"))
    doc_freqs = stored(file_terms.groupBy("term").agg(count("*").alias("holders")))
    terms = texts.select("number", "license", explode(_extract_terms()).alias("term"))
    term_freqs = terms.groupBy("number", "license", "term").count()
    idf = 1 + log((1 + files.count()) / (1 + zeroifnull("holders")))
    entry = struct("term", ((1 + log("count")) * idf).alias("weight"))
    by_text = term_freqs.join(doc_freqs, "term", "left").groupBy("number", "license")
    vectors = by_text.agg(
        collect_list(entry).alias("entries"),
        sqrt(F.sum(entry["weight"] ** 2)).alias("norm"),
    )
    entries = vectors.select("number", "license", "norm", inline("entries"))
    return stored(
        entries.withColumn("weight", col("weight") / col("norm")).drop("norm")
    )


def _select_best_match(matches: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    order = [
        col("license") == UNRECOGNISED,
        col("license") == ALL_RIGHTS_RESERVED,
        desc("shared_terms"),
        desc("cosine"),
        *map(asc, ("license", *tiebreakers)),
    ]
    return first_per_key(matches, [key], order)


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path, outermost first."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _with_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    def build_license_info(origin: str) -> Column:
        path = col("path").alias("license_path")
        return struct("license", lit(origin).alias("origin"), path, "cosine")

    dir_licenses = _select_best_match(
        file_licenses.filter("governs"), "directory", "path"
    ).select(
        col("directory").alias("ancestor"),
        build_license_info("inherited").alias("inherited"),
    )
    directories = file_licenses.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), F.size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    candidates = lookup_join(ancestors, dir_licenses, ["ancestor"])
    nearest = first_per_key(candidates, ["directory"], [desc("depth")])
    joined = lookup_join(
        file_licenses, nearest.select("directory", "inherited"), ["directory"], "left"
    )
    effective_license = when(
        col("license").isNotNull(), build_license_info("own")
    ).otherwise(col("inherited"))
    return joined.withColumn("applies", effective_license).select(
        "doc_id", "path", "applies.*"
    )
