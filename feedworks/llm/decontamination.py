"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalised to templates: lower-case words without punctuation, with a typed placeholder in each number,
name or unit slot. The templates are joined on sliding-window hashes. Windows that match an item at the same document
offset form an alignment, which is valid if its slot substitutions are consistent: each item value maps to one document
value, and distinct names stay distinct. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.documents import (
    document_key,
    identity_columns,
    sanitize_text,
    exclude_documents,
)
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin

# Placeholder IDs. Templates encode a word as its 63-bit hash, and a name as the negated hash until it is resolved.
NUMBER, NAME, UNIT = 1, 2, 3

NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, energy, data and money.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    ms second seconds minute minutes hour hours day days week weeks month months year years
    mph kph watt watts kw kwh joule joules calorie calories volt volts degree degrees kb mb gb tb
    $ € £ ¥ % dollar dollars euro euros cent cents yen percent
""".split()

# Words that are capitalised because they start a sentence. Any other capitalised word is treated as a name.
SENTENCE_OPENERS = """
    a after all an and are as at be because before but by calculate can determine did do does each every find for from
    given he her his how however i if in is it its let my no not now of on one or our she since so some suppose that
    the their then there these they this those to was we were what when where which while who why will with you your
    das dem den der des die ein eine ist mit nicht und von wenn wie
    au avec combien dans de du elle en est et il la le les pour que qui si sur un une
    con cuánto del el las lo los para por se su una y
""".split()

# Chinese and Japanese put no spaces between words, so each ideograph is a token.
_IDEOGRAPHS = r"㐀-䶿一-鿿"
# The first alternative is only a fast path for ASCII words.
_WORD = rf"\p{{Alpha}}++(?!\P{{ASCII}})|[[\p{{L}}\p{{M}}]&&[^{_IDEOGRAPHS}]]++|[{_IDEOGRAPHS}]"
_TOKEN = _WORD + r"|\p{Nd}++(?:[.,]\p{Nd}++)*+|[$€£¥%]"

# Maximum number of distinct window hashes to broadcast, at eight bytes each. Above this, a shuffle join is used.
MAX_BROADCAST_WINDOWS = 5_000_000

# A row may be copied once per window, so texts are first split into overlapping chunks of this many windows.
_CHUNK_SIZE = 512

# A template with fewer literal words than this would match anything.
_MIN_WORDS = 4


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    A pair matches if consistent alignments cover at least ``min_tokens`` of the item's tokens, or a ``min_coverage``
    fraction of them. The columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_tokens``, ``coverage``,
    ``first_token`` and ``last_token`` (zero-based positions in the document), and ``reparameterised`` (whether any slot
    value changed).

    An item shorter than ``window_size`` forms a single window. A window with fewer than four literal words counts if
    its values also match, or if its alignment has at least four literal words in total. Items that are null, empty or
    shorter than four tokens never match. Duplicate rows count once on both sides.
    """
    min_words = min(_MIN_WORDS, window_size)
    item_index = pin(_item_windows(benchmark, window_size, min_words))
    doc_windows = pin(
        _document_windows(docs, item_index, window_size, broadcast_windows)
    )
    alignment_keys = ["document", "item", "shift"]
    aligned = pin(
        _align_tokens(_join_windows(doc_windows, item_index, alignment_keys, min_words))
    )
    conflicts = _compute_consistency(aligned, alignment_keys).filter(
        F.col("consistency") < min_consistency
    )
    # Always keep verbatim windows, even if substitutions elsewhere in the item are inconsistent.
    valid = aligned.join(conflicts, alignment_keys, "left").filter(
        F.col("consistency").isNull() | F.col("verbatim")
    )
    matches = valid.groupBy("document", "item").agg(
        F.count_distinct("item_place").alias("matched_tokens"),
        F.min(F.col("shift") + F.col("item_place")).alias("first_token"),
        F.max(F.col("shift") + F.col("item_place")).alias("last_token"),
        F.bool_or(F.col("item_value") != F.col("value")).alias("reparameterised"),
    )
    coverage = F.col("matched_tokens") / F.col("item.n_tokens")
    return matches.filter(
        (F.col("matched_tokens") >= min_tokens) | (coverage >= min_coverage)
    ).select(
        *("document.*", "item.item_id", "matched_tokens", coverage.alias("coverage")),
        *("first_token", "last_token", "reparameterised"),
    )


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count (``n_items``) and best-match metrics.

    Matches are ranked by coverage, then matched tokens, then ``item_id``, all descending. The best-match columns are
    null for clean rows.
    """
    best_match = F.max(
        F.struct("coverage", "matched_tokens", "item_id", "reparameterised")
    ).alias("best")
    stats = matches.groupBy(document_key().alias("document")).agg(
        F.count("*").alias("n_items"), best_match
    )
    joined = (
        docs.select(*identity_columns())
        .withColumn("document", document_key())
        .join(stats, "document", "left")
    )
    return joined.select(
        "doc_id",
        "text_hash",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(
            f"best.{name}"
            for name in ("item_id", "matched_tokens", "coverage", "reparameterised")
        ),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    return exclude_documents(
        docs,
        pin(find_matches(docs, benchmark).select("doc_id", "text_hash").distinct()),
    )


def _build_templates(df: DataFrame, key: Column) -> DataFrame:
    """Return ``key``, the lower-case tokens as ``values``, and their hashes or placeholders as ``template``."""

    def encode_token(token: Column, value: Column) -> Column:
        is_name = (
            (token != value)
            & ~value.isin(SENTENCE_OPENERS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        is_number = F.ascii(value).between(ord("0"), ord("9")) | value.isin(
            NUMBER_WORDS
        )
        word_hash = F.shiftrightunsigned(F.xxhash64(value), 1)
        return (
            F.when(is_number, NUMBER)
            .when(value.isin(UNITS), UNIT)
            .when(is_name, -word_hash)
            .otherwise(word_hash)
        )

    tokenized = df.select(
        key,
        F.regexp_extract_all(sanitize_text(), F.lit(f" ?+({_TOKEN})")).alias("tokens"),
    )
    lowercased = tokenized.withColumn(
        "values", F.transform("tokens", lambda token: F.lower(token))
    )
    return lowercased.withColumn(
        "template", F.zip_with("tokens", "values", encode_token)
    ).drop("tokens")


def _explode_name_variants(df: DataFrame) -> DataFrame:
    """Emit each row twice, with names as slots and as literal words, so copies still match after a change of case."""
    return df.withColumn("name_floor", F.explode(F.lit([-NAME, 1 - 2**63])))


def _resolve_name_token(token: Column) -> Column:
    """Resolve a name to ``NAME`` (higher ``name_floor``) or its word hash (lower). Other tokens are unchanged."""
    return F.abs(F.greatest(token, "name_floor"))


def _with_windows(
    df: DataFrame, window_size: int, start_col: str, max_windows: int | None = None
) -> DataFrame:
    """Explode ``template`` into sliding windows of ``width`` tokens, adding ``start_col`` and the ``window`` hash."""
    n_windows = F.least(F.size("template") - F.col("width") + 1, F.lit(max_windows))
    # An inner explode would make Spark evaluate the template a second time to check that it has a window.
    starts = F.explode_outer(F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)))
    tokens = [
        F.when(
            F.col("width") > i,
            _resolve_name_token(F.get("template", F.col(start_col) + i)),
        )
        for i in range(window_size)
    ]
    return df.withColumn(start_col, starts).withColumn("window", F.xxhash64(*tokens))


def _item_windows(benchmark: DataFrame, window_size: int, min_width: int) -> DataFrame:
    """Return the items' windows with their token kinds, values and literal word positions (``word_places``)."""
    items = benchmark.select("item_id", "text").distinct()
    items = _build_templates(
        items, F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    )
    items_with_width = items.select(
        F.col("item").withField("n_tokens", F.size("values")).alias("item"),
        "values",
        "template",
        F.least(F.size("values"), F.lit(window_size)).alias("width"),
    )
    windows = _with_windows(
        _explode_name_variants(items_with_width), window_size, "item_start"
    )
    tokens, values = (
        F.slice(name, F.col("item_start") + 1, F.col("width"))
        for name in ("template", "values")
    )
    kinds = F.transform(tokens, _resolve_name_token)
    positions = F.transform(
        kinds,
        lambda kind, i: F.when(~kind.isin(NUMBER, NAME, UNIT), F.col("item_start") + i),
    )
    token_cols = [
        kinds.alias("kinds"),
        values.alias("item_values"),
        F.array_compact(positions).alias("word_places"),
    ]
    return (
        windows.filter(F.col("width") >= min_width)
        .select("window", "item", "item_start", *token_cols)
        .distinct()
    )


def _document_windows(
    docs: DataFrame, item_index: DataFrame, window_size: int, broadcast_windows: int
) -> DataFrame:
    """Return the document windows whose hash is in ``item_index``, with their values."""
    n_hashes, widths = item_index.agg(
        F.count_distinct("window"), F.collect_set(F.size("kinds"))
    ).first()
    item_hashes = item_index.select("window").distinct()
    width = F.explode(F.lit(sorted(widths) or [window_size])).alias("width")

    def slice_chunk(offset: Column) -> Column:
        slices = [
            F.slice(col, offset + 1, _CHUNK_SIZE + window_size - 1).alias(col)
            for col in ("values", "template")
        ]
        return F.struct(offset.alias("offset"), *slices)

    templates = _build_templates(
        docs, document_key(F.xxhash64("text")).alias("document")
    )
    chunks = F.inline_outer(
        F.transform(
            F.sequence(F.lit(0), F.size("template"), F.lit(_CHUNK_SIZE)), slice_chunk
        )
    )
    variants = _explode_name_variants(templates.select("document", chunks))
    windows = _with_windows(
        variants.select("*", width), window_size, "step", _CHUNK_SIZE
    )
    start = F.col("offset") + F.col("step")
    values = F.slice("values", F.col("step") + 1, F.col("width"))
    columns = ["document", start.alias("start"), "window", values.alias("values")]
    if n_hashes <= broadcast_windows:
        return windows.join(F.broadcast(item_hashes), "window", "semi").select(columns)
    return enrich(pin(windows.select(columns)), pin(item_hashes), ["window"], "inner")


def _join_windows(
    doc_windows: DataFrame,
    item_index: DataFrame,
    alignment_keys: list[str],
    min_words: int,
) -> DataFrame:
    """Join document windows to benchmark item windows.

    All number sequences of the same length share a template. A slot-heavy window is therefore joined on its values as
    well, or only at the position implied by an alignment with at least ``min_words`` literal words.
    """
    n_words = F.size("word_places")
    word_matches = enrich(
        doc_windows, item_index.filter(n_words > 0), ["window"], "inner"
    )
    slot_heavy = item_index.filter(n_words < min_words)
    if slot_heavy.isEmpty():
        return word_matches
    value_matches = enrich(
        doc_windows,
        slot_heavy.withColumn("values", F.col("item_values")),
        ["window", "values"],
        "inner",
    )
    words = word_matches.withColumn("shift", F.col("start") - F.col("item_start"))
    words = words.select(*alignment_keys, F.explode("word_places")).distinct()
    anchored = pin(
        words.groupBy(alignment_keys)
        .count()
        .filter(F.col("count") >= min_words)
        .drop("count")
    )
    expected = enrich(anchored, slot_heavy, ["item"], "inner").withColumn(
        "start", F.col("shift") + F.col("item_start")
    )
    position_matches = expected.drop("shift").join(
        doc_windows, ["document", "start", "window"]
    )
    return (
        word_matches.filter(n_words >= min_words)
        .unionByName(value_matches)
        .unionByName(position_matches)
    )


def _align_tokens(pairs: DataFrame) -> DataFrame:
    """Explode window pairs into token pairs. ``shift`` is the item's implied start offset in the document."""
    tokens = pairs.select(
        "*",
        F.posexplode(F.arrays_zip("kinds", "item_values", "values")).alias(
            "step", "token"
        ),
    )
    return tokens.groupBy(
        "document",
        "item",
        (F.col("start") - F.col("item_start")).alias("shift"),
        (F.col("item_start") + F.col("step")).alias("item_place"),
        F.col("token.kinds").alias("kind"),
        F.col("token.item_values").alias("item_value"),
        F.col("token.values").alias("value"),
    ).agg(F.bool_or(F.col("values") == F.col("item_values")).alias("verbatim"))


def _compute_consistency(aligned: DataFrame, alignment_keys: list[str]) -> DataFrame:
    """Return the fraction of distinct substitutions that are conflict-free, for each alignment with slots.

    Two substitutions conflict if they replace the same value, or map two names to the same replacement.
    """
    slots = aligned.filter(F.col("kind").isin(NUMBER, NAME, UNIT)).select(
        *alignment_keys, "kind", "item_value", "value"
    )
    replacement = F.when(F.col("kind") == NAME, F.col("value")).otherwise(
        F.concat_ws(" ", "item_value", "value")
    )
    n_distinct = F.least(
        F.size(F.collect_set("item_value")), F.size(F.collect_set(replacement))
    )
    return (
        slots.distinct()
        .groupBy(alignment_keys)
        .agg((2 * n_distinct / F.count("*") - 1).alias("consistency"))
    )
