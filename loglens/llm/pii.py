"""Removing personal data from texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  Removing them is not enough where other words name the same
person: a word that hardly occurs without a certain address tells the address.

How much a word tells is measured over the whole corpus.  An entity found in
``n_e`` of ``N`` documents carries ``ln(N / n_e)`` of information; a word gives
away ``ln(N * n_both / (n_word * n_e))`` of it.  In documents that mention the
entity, words that give away more than one share are replaced by their general
kind, and words that give away more than another are removed.  Only what
appears in several different texts counts as evidence, so copies of one
document prove nothing, even if each names another address; a signature at the
end of different texts does.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import stored

#: Different texts in which an entity must appear together with a word.
MIN_EVIDENCE = 5
#: Shares of an entity's information from which a word is made general or removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
_TOGETHER = 128  # values that are gathered in one block
_BLOCK_BITS = 10  # parts of texts are looked up in blocks of 2^10 characters


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  Patterns start only where a stretch of their
    first characters starts, or at the end of the previous match: from any
    other place in a stretch that fails they would fail again."""

    name: str
    hint: str
    pattern: str


EMAIL = Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = Kind("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = Kind("card", "", r"[0-9](?:[ -]?[0-9]){11,}+")
PHONE = Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]")
KINDS = (EMAIL, IP, CARD, PHONE)
GENERAL_TERM, REMOVED_TERM = "general_term", "removed_term"
_ORDER = [*(k.name for k in KINDS), GENERAL_TERM, REMOVED_TERM]

_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_SPAN = "struct<start:int,place:int,end:int,kind:string,value:string>"
_WORD = r"[\p{L}\p{N}]{3,}"


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == IP.name:
        return F.regexp_like(found, F.lit(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))
    if kind == CARD.name:
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == PHONE.name:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """What ``step`` makes of each item, as an array of type ``made``.

    ``step`` gets a position, from 0, and an item, and returns the next
    position and a value.  Appending copies an array, so values are gathered in
    blocks, and then the blocks: a long text with very many items stays quick.
    """

    def begin(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("made"))

    def add(seen: Column, item: Column) -> Column:
        at, value = step(seen.at, item)
        return F.struct(at.alias("at"), F.array_append(seen.made, value.cast(made)).alias("made"))

    def add_block(seen: Column, block: Column) -> Column:
        inside = F.aggregate(block, begin(seen.at, made), add)
        return _named(inside, lambda x: F.struct(x.at.alias("at"), F.array_append(seen.made, x.made).alias("made")))

    def cut(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_TOGETHER))
        return F.transform(starts, lambda start: F.slice(every, start, F.lit(_TOGETHER)))

    return F.flatten(F.aggregate(_named(items, cut), begin(F.lit(0), f"array<{made}>"), add_block, lambda seen: seen.made))


def spans(text: Column, pattern: Column, kind: str) -> Column:
    """Where the pattern matches, from the left and without overlaps, as an
    array of spans (characters from 0, end exclusive)."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("found"), F.length(g).alias("gap")))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + x.gap
        end = start + F.length(x.found)
        span = F.struct(
            start.alias("start"), F.lit(_ORDER.index(kind)).alias("place"), end.alias("end"),
            F.lit(kind).alias("kind"), x.found.alias("value"),
        )
        return end, F.when(_is_valid(kind, x.found), span)

    # Gaps outnumber matches by one: the last pair has no match.
    paired = F.filter(steps, lambda x: x.found.isNotNull())
    return F.filter(_running(paired, step, _SPAN), lambda span: span.isNotNull())


def personal_data(text: Column) -> Column:
    """The spans of all kinds in a text, by start and kind; none for NULL."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = [
        F.when(text.contains(k.hint) & F.regexp_like(text, F.lit(k.pattern)), spans(text, F.lit(k.pattern), k.name)).otherwise(none)
        for k in KINDS
    ]
    return F.array_sort(F.concat(*found))


def _blocks(text: Column) -> Column:
    """The text in blocks of equal length: a character's place in a text takes
    longer to find the further back it lies."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}"), F.lit(0))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text in blocks."""
    first, last = F.shiftright(start, _BLOCK_BITS), F.shiftright(end, _BLOCK_BITS)
    near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substr(near, start - F.shiftleft(first, _BLOCK_BITS) + 1, end - start)


def blank_out(text: Column, found: Column) -> Column:
    """The text with blanks in place of the spans; every other character keeps its place."""
    return _rewrite(text, found, lambda s: F.repeat(F.lit(" "), s.end - s.start))


def _rewrite(text: Column, found: Column, replacement: Callable[[Column], Column]) -> Column:
    """The text with each span replaced."""

    def rewritten(blocks: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            # A span that starts inside the one before only makes the hole longer.
            piece = F.when(s.start >= at, F.concat(_between(blocks, at, s.start), replacement(s))).otherwise("")
            return F.greatest(at, s.end), piece

        reached = F.coalesce(F.array_max(F.transform(found, lambda s: s.end)), F.lit(0))
        return F.concat(F.array_join(_running(found, step, "string"), ""), _between(blocks, reached, F.length(text)))

    return _named(_blocks(text), rewritten)


def replace_spans(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; general
    terms by ``<NUMBER>``, ``<NAME>`` or ``<WORD>``, removed ones by nothing."""

    def label(s: Column) -> Column:
        return (
            F.when(s.kind == REMOVED_TERM, "")
            .when(s.kind != GENERAL_TERM, F.concat(F.lit("<"), F.upper(s.kind), F.lit(">")))
            .when(F.regexp_like(s.value, F.lit("[0-9]")), "<NUMBER>")
            .when(F.regexp_like(s.value, F.lit(r"^\p{Lu}")), "<NAME>")
            .otherwise("<WORD>")
        )

    return F.when(F.size(found) == 0, text).otherwise(_rewrite(text, found, label))


def telling_terms(docs: DataFrame) -> DataFrame:
    """Per document ``id``: the lower-case words ``general`` and ``removed``
    that give away an entity which it mentions.  ``docs`` has ``id`` and ``text``."""
    marked = docs.select("id", "text", personal_data(F.col("text")).alias("found")).where(F.size("found") > 0)
    entities_of = F.array_distinct(F.transform("found", lambda s: F.lower(s.value)))
    content = F.xxhash64(replace_spans(F.col("text"), F.col("found")))
    named = marked.select("id", entities_of.alias("entities"), content.alias("content"))
    mentions = stored(named.select("id", "content", F.explode("entities").alias("entity")), "mentions")
    # Entities in the same documents are given away by the same words: one of them stands for all.
    in_ids = mentions.groupBy("entity", "id").agg(F.min("content").alias("content"))
    same = F.struct(F.count("*").alias("n"), *(F.sum(F.xxhash64("id", "content", F.lit(i)).cast("decimal(20,0)")).alias(f"sum_{i}") for i in range(2)))
    entities = (
        mentions.groupBy("entity")
        .agg(F.countDistinct("content").alias("evidence"), F.countDistinct("id").alias("n_e"))
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .join(in_ids.groupBy("entity").agg(same.alias("documents")), "entity")
        .groupBy("documents", "n_e").agg(F.min("entity").alias("entity"))
        .select("entity", "n_e")
    )
    known = stored(in_ids.join(entities, "entity"), "known")

    # A word in n_word documents tells at most ln(N / n_word) of ln(N / n_e), where that is more than n_e.
    total = docs.count()
    widest = known.agg(F.max("n_e")).first()[0] or 0
    common = max(widest, total * (widest / max(total, 1)) ** GENERALISE_FROM * (1 + 1e-9))
    words = lambda text: F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))
    counted = docs.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_word"))
    in_documents = stored(counted.where(F.col("n_word").between(MIN_EVIDENCE, common)), "telling_words")
    near = stored(
        docs.join(known.select("id").distinct(), "id")
        .select("id", F.explode(words(blank_out(F.col("text"), personal_data(F.col("text"))))).alias("term"))
        .join(in_documents.select("term"), "term"),
        "words_near",
    ).join(known, "id")
    together = stored(
        near.groupBy("entity", "term", "n_e")
        .agg(F.countDistinct("content").alias("evidence"), F.countDistinct("id").alias("n_both"))
        .where(F.col("evidence") >= MIN_EVIDENCE),
        "together",
    )
    told = F.try_divide(F.log(total * F.col("n_both") / F.col("n_word") / F.col("n_e")), F.log(F.lit(total) / F.col("n_e")))
    telling = together.join(in_documents, "term").withColumn("told", told).where(F.col("told") >= GENERALISE_FROM)
    chosen = near.select("id", "entity", "term").join(telling.select("entity", "term", "told"), ["entity", "term"])
    most = chosen.groupBy("id", "term").agg(F.max("told").alias("told"))
    return stored(
        most.groupBy("id").agg(
            F.collect_list(F.when(F.col("told") < REMOVE_FROM, F.col("term"))).alias("general"),
            F.collect_list(F.when(F.col("told") >= REMOVE_FROM, F.col("term"))).alias("removed"),
        ),
        "telling",
    )


def _mark(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, Column]:
    """The documents with numbered column names and ``found``, their spans; and the text's column."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    own_id, text = (F.col(names[docs.columns.index(c)]) for c in (id_column, text_column))
    numbered = docs.toDF(*names)
    terms = telling_terms(numbered.select(own_id.alias("id"), text.alias("text")))
    joined = numbered.join(terms, own_id == F.col("id"), "left").withColumn("base", personal_data(text))
    none = F.array().cast(f"array<{_SPAN}>")

    def of(words: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        return F.when((F.size(words) > 0) & text.isNotNull(), spans(blank_out(text, F.col("base")), pattern, kind)).otherwise(none)

    every = F.concat("base", of("general", GENERAL_TERM), of("removed", REMOVED_TERM))
    return joined.select(*names, F.array_sort(every).alias("found")), text


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id and ``found``, the spans of personal data
    and of telling words in the whole text.

    A NULL or empty text has none.  Rows that share an id count as one
    document when words are weighed; words of rows without an id are left
    alone, their personal data is found.  An empty table gives an empty result.
    """
    marked, _ = _mark(docs.select(id_column, text_column), id_column, text_column)
    return marked.select(F.col("c0").alias(id_column), "found")


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The documents with personal data and telling words replaced, and the
    length column, if there is one, brought up to date."""
    marked, text = _mark(docs, id_column, text_column)
    fields = docs.schema.fields
    cleaned = marked.select("*", replace_spans(text, F.col("found")).alias("cleaned"))
    made = {text_column: F.col("cleaned"), length_column: F.length("cleaned")}
    return cleaned.select(*(made.get(f.name, F.col(f"c{i}")).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)))


def digest_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, cards and phone
    numbers it holds, a SHA-256 digest of their spans, and all spans in text."""
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind.name)).cast("bigint")
    return find_personal_data(docs, id_column, text_column).select(
        id_column,
        *(count(k).alias(f"n_{k.name}") for k in KINDS),
        F.sha2(written(F.filter("found", lambda s: s.place < len(KINDS))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
