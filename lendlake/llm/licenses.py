"""Detect the licence of every file in a set of repositories, using only built-in Spark functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors
of word unigrams and bigrams. A file that declares no licence inherits one from the nearest
enclosing folder that has a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.frames import evaluate_once, store
from lendlake.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED
from lendlake.operators.lookups import lookup_join

# A line containing one of these keywords starts a candidate header, anywhere in the file.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
)
# Try each header at these line counts, and to the end of its comment or paragraph (capped below).
_HEADER_LINE_COUNTS = (1, 2, 4, 8, 16)
_MAX_COMMENT_LINES = 60
_NO_TEMPLATE = -1
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*)?(?:\.(?:md|rst|txt))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Detect `license` and `origin` for each row of `doc_id`, `repository`, `path` and `text`.

    `origin` is `license_file` or `header` for the file's own text, `inherited` with the licence
    file's path in `inherited_from`, or `none`. The cosine `similarity` must reach the threshold. An
    unmatched licence file is `NOASSERTION` and overrides those in parent folders. Candidates are
    ranked with named licences ahead of "all rights reserved", then by similarity and template
    length, then by name. Files with a null repository or path are excluded from inheritance.
    """
    files = files.select(
        "doc_id",
        "repository",
        "path",
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
        "text",
    )
    files = files.withColumns(
        {"passages": _extract_passages(), "file": monotonically_increasing_id()}
    )
    files = store(files.drop("text"), "passages")

    passages = files.select("file", explode("passages").alias("text"))
    passages = passages.withColumn("passage", xxhash64("text"))
    matches = match_templates(passages.select("passage", "text"), templates, threshold)
    matched_passages = lookup_join(passages, matches, ["passage"], "inner")
    best_matches = matched_passages.groupBy("file").agg(F.min("match").alias("own"))
    null_score = lit(None).cast("double")
    fallback_match = when(
        col("is_license_file"),
        _build_match_struct(lit(UNRECOGNISED), null_score, null_score),
    )
    files = files.drop("passages").join(best_matches, "file", "left")
    files = files.withColumns(
        {"own": coalesce("own", fallback_match), "folder": _extract_folder_segments()}
    )
    files = store(files, "own-licenses")

    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("nearest"), "inherited")
        .otherwise("none")
    )
    match = coalesce("own", "nearest.own")
    return lookup_join(
        files, _find_nearest_license_files(files), ["repository", "folder"]
    ).select(
        "doc_id",
        "repository",
        "path",
        match.license.alias("license"),
        origin.alias("origin"),
        match.cosine.alias("similarity"),
        when(isnull("own"), col("nearest.path")).alias("inherited_from"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best `match` for each numeric `passage` id whose `text` matches a template.

    Document frequencies are computed over all distinct passages and the templates. The join only
    produces rows for terms that a passage shares with a template.
    """
    license_names, template_texts = (
        lit([template[i] for template in templates]) for i in (0, 1)
    )
    template_rows = passages.sparkSession.range(0, 1, 1, 1).select(
        "id", posexplode(template_texts)
    )
    passage_rows = passages.select(
        "passage", lit(_NO_TEMPLATE).alias("template"), "text"
    ).distinct()
    vectors = _compute_tfidf_vectors(
        store(passage_rows.union(template_rows), "wordings"), ["passage", "template"]
    )

    is_passage = col("template") == _NO_TEMPLATE
    template_vectors = (
        vectors.filter(~is_passage).drop("passage").withColumnRenamed("weight", "own")
    )
    license_name = get(license_names, "template").cast("string")
    return (
        vectors.filter(is_passage)
        .select("passage", "term", "weight")
        .join(broadcast(template_vectors), "term")
        .groupBy("passage", "template", "norm")
        .agg(F.round(F.sum(expr("weight * own")), 9).alias("cosine"))
        .filter(col("cosine") >= threshold)
        .groupBy("passage")
        .agg(
            F.min(_build_match_struct(license_name, col("cosine"), col("norm"))).alias(
                "match"
            )
        )
    )


def _compute_tfidf_vectors(texts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute the TF-IDF `weight` of each hashed `term` per text, divided by its L2 `norm`."""
    term_counts = (
        texts.repartition(*key_cols)
        .select(*key_cols, explode(_extract_terms()).alias("term"))
        .groupBy(*key_cols, xxhash64("term").alias("term"))
        .count()
    )
    doc_frequencies = (
        term_counts.groupBy("term")
        .agg(count("*").alias("documents"))
        .filter("documents > 1")
    )
    idf = log((texts.count() + 1) / coalesce("documents", lit(1)))
    weight = ((1 + log("count")) * idf).alias("weight")
    term_stats = term_counts.join(
        store(doc_frequencies, "shared-terms"), "term", "left"
    )
    vectors = store(term_stats.select(*key_cols, "term", weight), "tf-idf")
    norms = vectors.groupBy(*key_cols).agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    return vectors.join(norms, key_cols).withColumn(
        "weight", col("weight") / col("norm")
    )


def _build_match_struct(
    license_name: Column, cosine: Column, template_norm: Column
) -> Column:
    """Build a sortable match struct whose minimum is the best match.

    Similarity dominates the score. Template length decides when one template contains another.
    """
    return struct(
        array_position(lit([PROPRIETARY, UNRECOGNISED]), license_name).alias(
            "fallback"
        ),
        F.round(-template_norm * cosine**4, 6).alias("weakness"),
        license_name.alias("license"),
        cosine.alias("cosine"),
    )


def _extract_passages() -> Column:
    """Extract the distinct candidate headers from `text`, plus the full text of a licence file."""

    def has_keyword(text: Column) -> Column:
        keywords = lit(list(_LICENSE_KEYWORDS))
        return evaluate_once(
            F.lower(text),
            lambda lower: exists(keywords, lambda keyword: lower.contains(keyword)),
        )

    def extract_headers(lines: Column) -> Column:
        def extract_headers_at(line: Column, index: Column) -> Column:
            window = F.slice(lines, index + 1, _MAX_COMMENT_LINES)
            same_prefix = transform(
                window,
                lambda other: _extract_line_prefix(other) == _extract_line_prefix(line),
            )
            block_length = (
                array_position(array_append(same_prefix, False), False) - 1
            ).cast("int")
            candidates = (
                array_join(F.slice(window, 1, n), "\n")
                for n in (*_HEADER_LINE_COUNTS, block_length)
            )
            return when(has_keyword(line), array(*candidates)).otherwise(array())

        return flatten(transform(lines, extract_headers_at))

    full_text = when(col("is_license_file"), array("text")).otherwise(array())
    return array_distinct(
        concat(evaluate_once(split("text", "\n"), extract_headers), full_text)
    )


def _extract_line_prefix(line: Column) -> Column:
    """Return a line's leading comment character, `a` for other text, or empty for a blank line."""
    return regexp_replace(regexp_extract(line, r"\S", 0), r"[^-#%*/;]", "a")


def _extract_terms() -> Column:
    """Tokenize `text` into words and version numbers, and append their bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return evaluate_once(
        regexp_extract_all(F.lower("text"), lit(_WORD_PATTERN), 0), append_bigrams
    )


def _extract_folder_segments() -> Column:
    """Return the folder segments of `path` as an array, skipping empty segments and `.`."""
    return array_remove(regexp_extract_all("path", lit(r"(?<![^/])([^/]+)/"), 1), ".")


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the `nearest` licence file per `repository` and `folder`, in it or in an ancestor."""
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy("repository", col("folder").alias("ancestor"))
        .agg(F.min(struct("own", "path")).alias("best"))
    )
    depths = sequence(lit(0), size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    folders = files.select("repository", "folder").dropna().distinct()
    folder_ancestors = folders.withColumn("ancestor", explode(ancestors))
    return (
        lookup_join(
            folder_ancestors, folder_licenses, ["repository", "ancestor"], "inner"
        )
        .groupBy("repository", "folder")
        .agg(max_by("best", size("ancestor")).alias("nearest"))
    )
