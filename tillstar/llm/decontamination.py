"""Finding benchmark questions in documents, also with other numbers, names or units in them.

Both sides become templates, in which those three kinds of word are typed placeholders. Windows of
the templates are joined by their hashes. The windows that line a document up with an item are then
put together, and the values in their slots are checked for consistency. Only built-in functions
are used.

Nearly all windows of the documents are dropped where they are read, by a Bloom filter whose size has
a fixed bound. So the plan is the same for a benchmark of any size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillstar.llm.documents import document_key, unwrap_rows, join_document_results
from tillstar.operators.joins import join_dimension, with_group_totals
from tillstar.workspace import materialize

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, weight, volume, time, speed and currency. Each also matches with a trailing "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year
    mph kph degree ° percent %
    dollar euro cent yen rupee usd eur gbp $ € £ ¥ ₹
""".split()

# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate each every find for from given he her his how if in is it of on
    she so suppose that the their then there these they this to we what when where which while who why with you
""".split()

# Windows with fewer non-placeholder tokens must match verbatim, or they would match any table or list of names.
MIN_PLAIN_WORDS = 3
# Maximum 64-bit blocks in the broadcast Bloom filter. Gives a 1% false positive rate at 10M benchmark windows.
FILTER_BLOCKS = 1 << 21
# Windows that occur more often in the benchmark are boilerplate, such as an instruction prefixed to every item.
MAX_OWN_USES = 16

_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TOKEN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|\p{{Nd}}++(?:[.,]\p{{Nd}}++)*+|[\p{{Sc}}%°{_CJK_RANGES}]"
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Add ``contaminated`` and the best match's ``item_id``, ``matched_tokens`` and ``verbatim`` to ``docs``.

    The best match is the longest one from ``leaks``. Ties prefer verbatim matches, then the lowest
    ``item_id``. Clean documents, including those with null or empty text, get a null item and 0 tokens.
    Each row is evaluated on its own full text regardless of ``doc_id``, and duplicate rows are
    preserved. Empty input returns no rows, and an empty benchmark flags nothing. Other columns pass
    through, unless an added column of the same name replaces them.
    """
    match = struct("item_id", "matched_tokens", "verbatim")
    rank = struct(-col("matched_tokens"), ~col("verbatim"), "item_id")
    best_matches = (
        leaks(docs, benchmark, window, min_tokens)
        .groupBy("document")
        .agg(min_by(match, rank).alias("best"))
    )
    return unwrap_rows(
        join_document_results(docs, best_matches),
        contaminated=isnotnull("best"),
        item_id=col("best.item_id"),
        matched_tokens=zeroifnull("best.matched_tokens"),
        verbatim=col("best.verbatim"),
    )


def leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Find each offset where a ``document`` matches at least ``min_tokens`` tokens of an item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text``. Tokens are words, numbers and unit symbols; case
    and punctuation are ignored. A match is either ``verbatim`` or follows the item's template with
    consistent substitutions: equal values stay equal, and distinct names stay distinct.

    Null items and items shorter than ``window`` tokens never match. Items with identical tokens are
    reported under their lowest ``item_id``. Boilerplate-only matches use the lowest id with that boilerplate.
    """
    item_windows = materialize(_item_windows(benchmark, window, min_tokens))
    hits = _match_windows(
        materialize(screened(_document_windows(docs, window), item_windows)),
        item_windows,
    )

    slots = arrays_zip("item_template", "item_values", "values")
    hit = struct(
        "item_start",
        (col("values") == col("item_values")).alias("verbatim"),
        slots.alias("tokens"),
    )
    alignments = hits.groupBy("document", "item_id", "form", "needed", "offset")
    alignments = alignments.agg(sort_array(collect_set(hit)).alias("hits"))
    alignments = alignments.withColumn(
        "verbatim_hits", F.filter("hits", lambda x: x["verbatim"])
    )
    alignments = alignments.withColumns(
        {
            "tokens": _covered_tokens(col("hits")),
            "verbatim_tokens": size(_covered_tokens(col("verbatim_hits"))),
        }
    )

    n_matched = when(_has_consistent_slots(col("tokens")), size("tokens")).otherwise(
        col("verbatim_tokens")
    )
    matches = alignments.withColumn("matched_tokens", n_matched).filter(
        col("matched_tokens") >= col("needed")
    )
    is_verbatim = (col("matched_tokens") == col("verbatim_tokens")).alias("verbatim")
    group_keys = ["document", "item_id", "offset"]
    best_form = F.max(struct("matched_tokens", is_verbatim)).alias("best_form")
    return matches.groupBy(group_keys).agg(best_form).select(*group_keys, "best_form.*")


def screened(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Bloom-filter ``windows`` by the hashes in ``item_windows`` without shuffling them. False positives may remain."""
    digest = col("window_hash")
    one = lit(1).cast("long")
    block = pmod(digest, lit(FILTER_BLOCKS)).alias("block")
    bits = [
        call_function("shiftleft", one, shiftright(digest, shift).bitwiseAND(63))
        for shift in _FILTER_BIT_SHIFTS
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = item_windows.groupBy(block).agg(bit_or(mask).alias("bits"))
    probed = windows.select("*", block).join(broadcast(bloom_filter), "block")
    return probed.filter(col("bits").bitwiseAND(mask) == mask).select(windows.columns)


def _match_windows(doc_windows: DataFrame, items: DataFrame) -> DataFrame:
    """Return the windows shared by each document and item ``form``, with their alignment ``offset``.

    Joining directly on boilerplate would produce a cross product of the documents and items that
    contain it, so it is deduplicated and joined as a separate form. Items are matched on their other
    windows first, and their boilerplate windows are then looked up only at the expected positions.
    """
    items = materialize(
        with_group_totals(
            items, "window_hash", (count("*") > MAX_OWN_USES).alias("is_stock")
        )
    )
    boilerplate = items.filter("is_stock")
    seeds = items.filter(~col("is_stock")).unionByName(
        _deduplicate_boilerplate(boilerplate)
    )
    hits = join_dimension(doc_windows, seeds, "window_hash", "inner").withColumn(
        "offset", col("start") - col("item_start")
    )
    hits = materialize(hits)
    expected = join_dimension(
        hits.select("document", "form", "offset").distinct(),
        boilerplate,
        "form",
        "inner",
    )
    expected = expected.withColumn("start", col("offset") + col("item_start"))
    return hits.unionByName(
        expected.join(doc_windows, ["document", "start", "window_hash"])
    )


def _deduplicate_boilerplate(boilerplate: DataFrame) -> DataFrame:
    """Merge forms with the same boilerplate windows and relative positions, keeping the lowest ``item_id``."""
    by_form = Window.partitionBy("form")
    positioned = boilerplate.withColumn(
        "place", col("item_start") - F.min("item_start").over(by_form)
    )
    fingerprint = bit_xor(
        xxhash64("place", "needed", "item_values", "item_template")
    ).over(by_form)
    first_row = F.min(
        struct("item_id", "form", *boilerplate.drop("item_id", "form").columns)
    ).alias("first")
    deduplicated = (
        positioned.withColumn("wording", fingerprint)
        .groupBy("wording", "place")
        .agg(first_row)
    )
    return deduplicated.select(
        col("first").withField("form", col("wording")).alias("first")
    ).select("first.*")


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased tokens (``values``) and their ``template``."""
    units = [unit + suffix for unit in UNITS for suffix in ("", "s")]

    def to_template_token(token: Column, value: Column) -> Column:
        is_capitalized = (token != value) & (token != upper(token))
        return (
            when(value.between("0", ":") | value.isin(NUMBER_WORDS), NUMBER)
            .when(value.isin(units), UNIT)
            .when(is_capitalized & ~value.isin(SENTENCE_OPENERS), NAME)
            .otherwise(value)
        )

    tokenized = texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
    tokenized = tokenized.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    return tokenized.withColumn(
        "template", zip_with("tokens", "values", to_template_token)
    ).drop("text", "tokens")


def _split_into_windows(templates: DataFrame, window: int) -> DataFrame:
    """Explode ``values`` and ``template`` into sliding windows, each with a ``start`` and ``window_hash``."""
    starts = when(size("values") >= window, sequence(lit(0), size("values") - window))
    windows = templates.withColumn("start", explode(starts))
    windows = windows.withColumns(
        {
            name: F.slice(name, col("start") + 1, window)
            for name in ("values", "template")
        }
    )
    n_plain_words = size(reduce(array_remove, PLACEHOLDERS, col("template")))
    hash_input = when(n_plain_words >= MIN_PLAIN_WORDS, col("template")).otherwise(
        col("values")
    )
    return windows.withColumn("window_hash", xxhash64(hash_input))


def _document_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each document window keyed by its template hash, and also by its literal hash if that differs."""
    windows = _split_into_windows(
        _build_templates(docs.select(document_key(), "text")), window
    )
    hashes = explode(array_distinct(array("window_hash", xxhash64("values"))))
    return windows.select("document", "start", "values", hashes.alias("window_hash"))


def _item_windows(benchmark: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Return the windows for each ``form`` of each benchmark item.

    Name detection depends on capitalization, so each item gets one template for its original casing and
    one for all-lowercase or all-uppercase text. Its literal form has no slots and matches copies in any case.
    """
    case_variants = explode(array("text", lower("text"), upper("text"))).alias("text")
    templates = _build_templates(benchmark.select("item_id", case_variants))
    forms = templates.select(
        "item_id", "values", explode(array("template", "values")).alias("template")
    )
    forms = forms.groupBy("values", "template").agg(F.min("item_id").alias("item_id"))
    n_required = least(size("values"), lit(min_tokens)).alias("needed")
    windows = _split_into_windows(
        forms.select("*", xxhash64("values", "template").alias("form"), n_required),
        window,
    )
    return windows.withColumnsRenamed(
        {name: f"item_{name}" for name in ("start", "values", "template")}
    )


def _covered_tokens(hits: Column) -> Column:
    """Concatenate the tokens of sorted windows, trimming each window's overlap with the next."""

    def trim_overlap(hit: Column, index: Column) -> Column:
        distance_to_next = get(hits, index + 1)["item_start"] - hit["item_start"]
        return F.slice(hit["tokens"], 1, least(distance_to_next, size(hit["tokens"])))

    return flatten(transform(hits, trim_overlap))


def _has_consistent_slots(tokens: Column) -> Column:
    """Check that each item slot value maps to a single document value, and that names map one-to-one."""

    def n_distinct(slot_types: list[str], *fields: str) -> Column:
        def slot_key(token: Column) -> Column:
            plural_suffix = when(token["item_template"] == UNIT, "s").otherwise("")
            return concat_ws(
                " ", *[rtrim(token[field], plural_suffix) for field in fields]
            )

        slots = F.filter(tokens, lambda token: token["item_template"].isin(slot_types))
        return size(array_distinct(transform(slots, slot_key)))

    has_unique_mapping = n_distinct(
        [*PLACEHOLDERS], "item_values", "values"
    ) == n_distinct([*PLACEHOLDERS], "item_values")
    return has_unique_mapping & (
        n_distinct([NAME], "item_values", "values") == n_distinct([NAME], "values")
    )
