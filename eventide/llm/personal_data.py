"""Personal data: patterns find it, corpus statistics find what gives it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Masking those may not be enough: a word that hardly ever occurs apart from one
address still tells a reader whose address was there. Every word of a document is
weighed against the entities next to it, that is, with no other entity between.
With ``share(entity)`` and ``share(entity | word)`` the shares of all documents
and of those with the word that hold the entity,

    disclosure = log(share(entity | word) / share(entity)) / log(1 / share(entity))

is 1 when the word gives the entity away and 0 when it says nothing about it. The
second share is estimated as if the word had also been seen in ``prior`` average
documents, so that few documents prove less than many, but even an entity of a
single document gets its verdict. Words at or above one threshold are generalised
(their shape is kept), at or above a higher one removed, wherever they stand in
the documents that hold the entity.

Missing texts count as empty, texts are read whole whatever their length, and
repeated rows count once as a document but are each reported. Spans that start
together are listed in the order of ``KINDS``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import documents, same_document, stored, text_key, whole_text

#: Each match starts where the last one ended or where no longer match could
#: have started; with possessive repeats no text makes the search backtrack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"\p{L}[\p{L}\p{M}\p{N}'-]+"
#: Matches placed, and characters searched for a place, at a time.
BLOCK, TEXT_BLOCK = 512, 4096


@dataclass(frozen=True)
class Disclosure:
    #: Average documents that every word is taken to have been seen in besides its own.
    prior: float = 1.0
    generalise: float = 0.8
    remove: float = 0.95


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: What a match must also satisfy.
VALID = {
    "email": lambda value: value.isNotNull(),
    "ip": lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda value: F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value)),
    "phone": lambda value: F.length(digits(value)).between(10, 15),
}


SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def numbered(kind: str) -> Column:
    """The spans in column ``kind`` with the kind's number."""
    number = F.lit(KINDS.index(kind))
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def gathered(items: str, add: Callable[[Column, Column], Column], none: Column) -> Column:
    """The array that ``add`` collects from an array of items. It gets and returns
    a :func:`state`: the position reached in the text and what was found.

    Adding to an array copies it, so items are taken block by block: texts with
    very many of them take hardly more time for each."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))
    found = F.aggregate(
        blocks,
        state(F.lit(0), none),
        lambda a, block: F.aggregate(block, state(a["at"], none), add, lambda b: state(b["at"], F.concat(a["found"], b["found"]))),
        lambda a: a["found"],
    )
    return F.when(F.size(items) > 0, found)


def state(at: Column, found: Column) -> Column:
    return F.struct(at.alias("at"), found.alias("found"))


def placed(pieces: str) -> Column:
    """The wanted matches of a text with their positions. ``pieces`` holds, for
    each match, the ``gap`` before it, the ``match`` and whether it is ``wanted``."""

    def add(a: Column, piece: Column) -> Column:
        start = a["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("value"))
        return state(end, F.when(piece["wanted"], F.concat(a["found"], F.array(span))).otherwise(a["found"]))

    return gathered(pieces, add, F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)"))


def stretches(places: str) -> Column:
    """What lies before and between places sorted by start, which may overlap."""

    def add(a: Column, place: Column) -> Column:
        stretch = F.struct(a["at"].alias("from"), place["start"].alias("to"))
        return state(F.greatest(a["at"], place["end"]), F.when(place["start"] > a["at"], F.concat(a["found"], F.array(stretch))).otherwise(a["found"]))

    return gathered(places, add, F.expr("cast(array() as array<struct<from: int, to: int>>)"))


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text, spans`` with the pattern matches of each text,
    by start and kind; positions in code points, the end exclusive."""
    rows = docs.select("doc_id", whole_text().alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn("match", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        rows = rows.withColumn("wanted", F.transform("match", VALID[kind]))
        rows = rows.withColumn("gap", F.when(F.exists("wanted", lambda wanted: wanted), F.split("text", pattern, -1)))
        rows = rows.withColumn("pieces", F.arrays_zip("gap", "match", "wanted")).withColumn(kind, placed("pieces"))
        rows = rows.withColumn(kind, numbered(kind)).drop("match", "wanted", "gap", "pieces")
    each = [F.coalesce(kind, F.expr(f"cast(array() as {SPANS})")) for kind in PATTERNS]
    return rows.select("doc_id", text_key(F.col("text")).alias("text_key"), "text", F.sort_array(F.concat(*each)).alias("spans"))


def part_of_text(blocks: str, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text cut into ``blocks``:
    finding a place in a long string means reading all before it."""
    first = F.floor(start / TEXT_BLOCK).cast("int")
    n_blocks = F.greatest(F.floor(end / TEXT_BLOCK).cast("int") - first + 1, F.lit(0))
    return F.substring(F.array_join(F.slice(blocks, first + 1, n_blocks), ""), start % TEXT_BLOCK + 1, end - start)


def in_blocks(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))


def entity(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], F.lower(span["value"]))


def with_words(rows: DataFrame, text: str) -> DataFrame:
    """A row for each word of column ``text``, with its place and value in ``s``."""
    return (
        rows.withColumn("match", F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
        .withColumn("wanted", F.transform("match", lambda word: F.lit(True)))
        .withColumn("gap", F.split(text, TERM, -1))
        .withColumn("pieces", F.arrays_zip("gap", "match", "wanted"))
        .withColumn("s", F.explode(placed("pieces")))
    )


def nearby_terms(found: DataFrame) -> DataFrame:
    """A row for each entity and word next to it: ``doc_id, text_key, entity, start,
    end, term``."""

    def surroundings(span: Column, i: Column) -> Column:
        left = F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
        right = F.coalesce(F.get("spans", i + 1)["start"], F.length("text"))
        return F.struct(
            entity(span).alias("entity"),
            part_of_text("blocks", left, span["start"]).alias("before"),
            part_of_text("blocks", span["end"], right).alias("after"),
            left.alias("left_from"),
            span["end"].alias("right_from"),
        )

    around = (
        found.filter(F.size("spans") > 0)
        .withColumn("blocks", in_blocks("text"))
        .select("doc_id", "text_key", F.inline(F.transform("spans", surroundings)))
    )
    sides = []
    for side, begin in (("before", "left_from"), ("after", "right_from")):
        places = [(F.col(begin) + F.col(f"s.{edge}")).alias(edge) for edge in ("start", "end")]
        sides.append(with_words(around, side).select("doc_id", "text_key", "entity", *places, F.lower("s.value").alias("term")))
    return sides[0].unionByName(sides[1])


def disclosure_scores(docs: DataFrame, near: DataFrame, prior: float) -> DataFrame:
    """``entity, term, disclosure`` of every entity and word next to it. An entity
    that all documents hold can't be given away."""
    document = F.struct("doc_id", "text_key")
    pairs = near.groupBy("entity", "term").agg(F.countDistinct(document).alias("both"))
    entities = near.groupBy("entity").agg(F.countDistinct(document).alias("with_entity"))
    terms = (
        docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(whole_text()), F.lit(TERM), F.lit(0)))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    share = F.col("with_entity") / F.lit(docs.count())
    told = (F.col("both") + share * prior) / (F.col("with_term") + prior)
    scored = pairs.join(entities, "entity").join(terms, "term")
    return scored.select("entity", "term", F.when(share < 1, F.log(told / share) / -F.log(share)).alias("disclosure"))


def telling_words(found: DataFrame, telling: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end, disclosure`` of every word that discloses
    an entity of its document, wherever in the text it stands. Words within a
    pattern match are left out: they are masked with it."""
    entities = found.select("doc_id", "text_key", F.explode(F.array_distinct(F.transform("spans", entity))).alias("entity"))
    terms = stored(entities.join(telling, "entity").groupBy("doc_id", "text_key", "term").agg(F.max("disclosure").alias("disclosure")), "personal_data")
    text_end = F.struct(F.length("text").alias("start"), F.length("text").alias("end"))
    words = with_words(
        found.join(terms, same_document(found, terms), "left_semi")
        .withColumn("places", F.concat(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(text_end)))
        .select("doc_id", "text_key", in_blocks("text").alias("blocks"), F.explode(stretches("places")).alias("stretch"))
        .select("doc_id", "text_key", F.col("stretch.from").alias("from"), part_of_text("blocks", F.col("stretch.from"), F.col("stretch.to")).alias("part")),
        "part",
    ).select("doc_id", "text_key", (F.col("from") + F.col("s.start")).alias("start"), (F.col("from") + F.col("s.end")).alias("end"), F.lower("s.value").alias("word"))
    told = terms.select(F.col("doc_id").alias("told_id"), F.col("text_key").alias("told_key"), "term", "disclosure")
    same = F.col("doc_id").eqNullSafe(F.col("told_id")) & (F.col("text_key") == F.col("told_key")) & (F.col("word") == F.col("term"))
    return words.join(told, same).select("doc_id", "text_key", "start", "end", "disclosure")


def find_personal_data(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """One row per document row: ``doc_id, text_key, base, terms``.

    ``base`` holds the pattern matches (``start, kind, end, value``; ``kind``
    indexes ``KINDS``), ``terms`` the words that disclose them (``start, kind,
    end, disclosure``). Both are empty for a missing or empty text."""
    found = stored(base_spans(docs).withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal_data")
    near = stored(nearby_terms(found), "personal_data")
    scores = disclosure_scores(docs, near, settings.prior)
    telling = stored(scores.filter(F.col("disclosure") >= settings.generalise), "personal_data")
    spans = (
        stored(telling_words(found, telling), "personal_data")
        .groupBy("doc_id", "text_key", "start", "end")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosure"))).alias("terms"))
    )
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, disclosure: double>>)")
    joined = found.join(spans, same_document(found, spans), "left")
    return joined.select(found["doc_id"], found["text_key"], found["spans"].alias("base"), F.coalesce(spans["terms"], none).alias("terms"))


def sanitise(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """``doc_id, text`` with matches replaced by their kind, generalised words by
    ``[name]`` or ``[word]``, and removed words left out. Of overlapping spans
    the first counts."""
    found = find_personal_data(docs, settings).dropDuplicates(["doc_id", "text_key"])
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", text_key(F.col("text")))
    rows = texts.join(found, same_document(texts, found), "left").select(texts["doc_id"], "text", "base", "terms")
    labels = "array(" + ", ".join(f"'[{kind}]'" for kind in PATTERNS) + ")"
    spans = f"""array_sort(concat(
        transform(base, s -> named_struct('start', s.start, 'end', s.end, 'put', {labels}[s.kind])),
        transform(terms, s -> named_struct('start', s.start, 'end', s.end, 'put', case
            when s.disclosure >= {settings.remove} then ''
            when substring(text, s.start + 1, 1) rlike '\\\\p{{Lu}}' then '[name]' else '[word]' end))))"""
    masked = """aggregate(spans, named_struct('at', 0, 'out', ''),
        (a, s) -> if(s.start < a.at, a, named_struct('at', s.end, 'out', concat(a.out, substring(text, a.at + 1, s.start - a.at), s.put))),
        a -> concat(a.out, substring(text, a.at + 1)))"""
    return rows.withColumn("spans", F.expr(spans)).select("doc_id", F.expr(masked).alias("text"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind, the digest of the pattern matches, all spans, and how many
    telling words would be generalised and removed."""
    settings = Disclosure()
    found = find_personal_data(documents(spark, tables_dir), settings)
    places = [F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))) for c in ("base", "terms")]
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as bigint)").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    removed = F.size(F.filter("terms", lambda s: s["disclosure"] >= settings.remove)).cast("bigint")
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.sort_array(F.concat(*places))).alias("spans"),
        (F.size("terms") - removed).alias("n_generalised"), removed.alias("n_removed"),
    )
