"""Finding and removing benchmark text in training documents, with built-in functions only.

The hashes of the benchmark's word windows are broadcast. Every window of every document is hashed
and looked up in the scan's own stage, and a hit counts only if the words themselves are equal.
Nothing but hits and one row per document is shuffled.
"""

from functools import reduce
from math import ceil
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripcast.llm.identity import DOCUMENT_KEY_COLUMNS, document_key, join_findings
from tripcast.llm.spans import between, bind_once, span, total_span_length
from tripcast.sources.storage import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Words are separated by every ASCII character that is neither a letter nor a digit.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Stands for the document itself among the positions of its windows.
_DOCUMENT_ROW = -1


def normalised_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    lowered = coalesce(text.cast("string"), lit(""))
    for letter in ascii_uppercase:
        lowered = replace(lowered, lit(letter), lit(letter.lower()))
    return regexp_extract_all(lowered, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report, for each row of ``docs``, where windows of ``benchmark`` items occur in its text.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. The
    result has ``doc_id``, ``n_words``, ``hit_spans`` (maximal runs of words inside occurrences),
    ``n_hit`` (the words in them) and the sorted ``item_ids`` whose windows occur.

    Null and empty texts have no words, on either side; long ones are scanned whole. Rows with null
    or repeated ids are reported like any other. A repeated item counts once, and one without an id
    hits but is not listed. Without items nothing is hit; without documents there are no rows. No
    other columns are read. A benchmark beyond ``max_broadcast_bytes`` is looked up in parts of
    that size, at one scan of the documents each.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    each_copy = report.withColumn("copy", explode(sequence(lit(1), "copies")))
    n_hit = total_span_length(col("hit_spans")).alias("n_hit")
    return each_copy.select("doc_id", "n_words", "hit_spans", n_hit, "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The rows in which ``find_contamination`` hits nothing, with all their columns."""
    hits = _find_contaminated_spans(docs, benchmark, window_words, max_broadcast_bytes)
    return join_findings(docs, hits, "anti")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Cut the words that ``find_contamination`` hits out of ``text``, with the gaps after them.

    All rows and columns stay, and ``hit_spans`` is added or replaced: null where nothing was cut.
    """
    hits = _find_contaminated_spans(docs, benchmark, window_words, max_broadcast_bytes)
    # With a space in front, the first part precedes all words and each other part opens with one.
    word_start = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    parts = split(concat(lit(" "), "text"), word_start)

    def remaining(parts: Column) -> Column:
        runs = transform(
            between(col("hit_spans"), F.size(parts) - 1),
            lambda kept: F.slice(parts, kept["start"] + 2, kept["end"] - kept["start"]),
        )
        return concat(substr(parts[0], lit(2)), array_join(flatten(runs), ""))

    text = when(isnull("hit_spans"), col("text")).otherwise(bind_once(parts, remaining))
    return join_findings(docs, hits).withColumn("text", text)


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, size: int, max_bytes: int
) -> DataFrame:
    report = _build_contamination_report(docs, benchmark, size, max_bytes)
    return materialize(
        report.filter("size(hit_spans) > 0").select(*DOCUMENT_KEY_COLUMNS, "hit_spans")
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, size: int, max_bytes: int
) -> DataFrame:
    """One row per document key, with the number of ``copies`` that share it."""
    if size < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_benchmark_windows(benchmark, size))
    row_bytes = (
        "96 + 16 * size(window) + octet_length(to_json(struct(window, item_ids)))"
    )
    n_bytes, sizes = windows.selectExpr(
        f"sum({row_bytes})", "collect_set(size(window))"
    ).first()
    n_parts = ceil((n_bytes or 1) / max_bytes)

    scans = []
    for part in range(n_parts):
        own = windows.filter(pmod("hash", lit(n_parts)) == part)
        rows = _look_up(
            docs, own, sorted(sizes) or [size], with_document_rows=part == 0
        )
        scans.append(rows if part == n_parts - 1 else materialize(rows))

    hit = when(isnotnull("size"), span(col("position"), expr("position + size")))
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    return (
        reduce(DataFrame.union, scans)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "doc_id", "n_words")
        .agg(
            count_if(isnull("size")).alias("copies"),
            _merge_spans(collect_set(hit)).alias("hit_spans"),
            item_ids.alias("item_ids"),
        )
    )


def _benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each different ``window`` with its ``hash`` and the ``item_ids`` that hold it."""
    starts = sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))
    return (
        benchmark.select(
            "item_id", _evaluate_once(normalised_words(col("text"))).alias("words")
        )
        .filter("size(words) > 0")
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), size).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", xxhash64(_word_hashes("window")))
    )


def _look_up(
    docs: DataFrame, windows: DataFrame, sizes: list[int], with_document_rows: bool
) -> DataFrame:
    """A row per verified occurrence, with its ``size``; and one per document, without."""

    def hash_of(size: int) -> Column:
        words = (get("hashes", col("position") + offset) for offset in range(size))
        return when(
            col("position").between(0, F.size("hashes") - size), xxhash64(*words)
        )

    candidates = (
        docs.select(*document_key(), "doc_id", "text")
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "doc_id",
            _evaluate_once(normalised_words(col("text"))).alias("words"),
        )
        .withColumn("hashes", _evaluate_once(_word_hashes("words")))
        .withColumn(
            "position", explode(sequence(lit(_DOCUMENT_ROW), F.size("words") - 1))
        )
        .select(
            "*", posexplode(array(*map(hash_of, sizes))).alias("size_no", "own_hash")
        )
    )
    is_occurrence = expr(
        "own_hash = hash AND window = slice(words, position + 1, size(window))"
    )
    is_document = expr(f"position = {_DOCUMENT_ROW} AND size_no = 0") & lit(
        with_document_rows
    )
    return (
        candidates.join(broadcast(windows), is_occurrence, "left")
        .filter(isnotnull("hash") | is_document)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "position",
            array_size("window").alias("size"),
            "item_ids",
        )
    )


def _merge_spans(hits: Column) -> Column:
    """The maximal runs of the positions that any of the short spans ``hits`` covers."""
    covered = flatten(
        transform(hits, lambda hit: sequence(hit["start"], hit["end"] - 1))
    )

    def runs(positions: Column) -> Column:
        def without_neighbour(step: int) -> Column:
            return F.filter(
                positions,
                lambda own, i: ~get(positions, i + step).eqNullSafe(own + step),
            )

        firsts = without_neighbour(-1)
        lasts = without_neighbour(1)
        return zip_with(firsts, lasts, lambda first, last: span(first, last + 1))

    return bind_once(sort_array(array_distinct(covered)), runs)


def _word_hashes(words: str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _evaluate_once(value: Column) -> Column:
    """``value`` as a generated column, which the optimizer cannot copy into its readers."""
    return explode(array(value))
