"""Masking personal data, and the terms that would give it away. Built from SQL functions alone.

Masking an address is of little use if a name that always stands beside it stays. Following Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term t
discloses PMI(e, t) = log(p(e | t) / p(e)) of the -log p(e) that identify a protected entity e. The
probabilities are shares of all documents, and e and t co-occur in each document that has both.

In a document that mentions an entity, any term that discloses too much of it is changed
everywhere: generalised to its first letters if these are common enough to be safe, or else removed.
Documents without personal data are left alone, and their texts are never shuffled.

Entities that are in just the same documents are disclosed by the same terms, and terms that are in
just the same documents disclose the same entities. Only these classes are paired, so a long list of
names and addresses makes no square of pairs. What remains of a document's pairs is made in tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbook.llm.personal_data import (
    find_mentions,
    has_personal_data,
    find_regex_matches,
)
from crewbook.llm.shards import select_texts
from crewbook.operators.joins import join_lookup, keep_known_keys, tiled_join
from crewbook.scratch import save_step

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
GENERALISED, REMOVED = "generalised", "removed"

_SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """A term is changed if it discloses `most_disclosure` of an entity's information, or more.

    Every entity is scored. Meeting in fewer than `least_documents` documents is weak evidence, so
    p(e | t) is then smoothed: each missing meeting counts as one more document with the term alone.
    A generalised term keeps `stem_length` characters.
    """

    most_disclosure: float = 0.9
    least_documents: int = 2
    stem_length: int = 3


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Per row: `doc_id`, the sanitised `text`, and the changed `spans` of the original, in order.

    A span has `start` and `end` in code points, and a `kind`: email, ip, card, phone, generalised
    or removed. It is replaced by its kind in brackets, or by the stem and an ellipsis; a span
    inside another disappears with it. A null text becomes empty, with no spans. Repeated rows count
    as documents of their own. Texts of any length are searched whole, and other columns are
    ignored. An empty table gives an empty result.
    """
    texts = select_texts(docs)
    is_personal = has_personal_data(F.col("text"))
    personal = save_step(
        texts.where(is_personal).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = save_step(find_mentions(personal))
    masks = mentions.select(
        "row", "start", "end", "kind", _placeholder(F.col("kind")).alias("new")
    )
    changes = masks.unionByName(
        _redact_disclosing_terms(texts, personal, mentions, policy)
    )
    untouched = texts.where(~is_personal).withColumn(
        "spans", F.array().cast(_SPANS_TYPE)
    )
    return _apply_redactions(personal, changes).unionByName(untouched)


def _placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), kind, F.lit("]"))


def _redact_disclosing_terms(
    texts: DataFrame,
    personal: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """The changes (`row`, `start`, `end`, `kind`, `new`) to terms that disclose too much."""
    terms = save_step(_unmasked_terms(personal, mentions))
    counted = (
        texts.select(_explode_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    vocabulary = save_step(counted)
    disclosure = _DisclosureChecks(texts.count(), policy)
    # A term counts inside a mention too, as in the vocabulary, unless it is masked everywhere.
    held = keep_known_keys(personal.select("row", _explode_terms()), terms, "term")
    classed = save_step(_with_term_classes(held, vocabulary))
    risks = _find_risky_classes(
        classed, save_step(_representative_entities(mentions)), disclosure
    )

    start = F.substring("term", 1, policy.stem_length).alias("stem")
    stems = vocabulary.groupBy(start).agg(F.max("with_term").alias("with_stem"))
    risky = join_lookup(
        classed.join(risks, ["row", "class"]).select("*", start), stems, "stem"
    )
    # At worst a stem is in all documents of the entity, and in no more than its commonest term.
    stem_is_safe = ~disclosure.is_too_much(F.col("with_entity") / F.col("with_stem"))
    is_shorter = F.length("term") > policy.stem_length
    verdicts = risky.select(
        "row", "term", (is_shorter & stem_is_safe).alias("stem_is_safe")
    )
    stem = F.concat(F.substring("match", 1, policy.stem_length), F.lit("…"))
    return terms.join(verdicts, ["row", "term"]).select(
        "row",
        "start",
        "end",
        F.when(F.col("stem_is_safe"), GENERALISED).otherwise(REMOVED).alias("kind"),
        F.when(F.col("stem_is_safe"), stem)
        .otherwise(_placeholder(F.lit(REMOVED)))
        .alias("new"),
    )


def _unmasked_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each `term` that doesn't start inside a mention, with its place and its spelling, `match`."""
    both = find_regex_matches(texts, TERM_PATTERN).unionByName(
        mentions.select("row", "start", "end"), True
    )
    in_order = Window.partitionBy("row").orderBy("start")
    masked_until = F.max(F.when(F.isnull("match"), F.col("end")).otherwise(0)).over(
        in_order
    )
    terms = both.withColumn("masked_until", masked_until).where("masked_until <= start")
    return terms.select("row", "start", "end", "match", F.lower("match").alias("term"))


def _explode_terms() -> Column:
    """One row for each distinct `term` of the whole `text`."""
    terms = F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    return F.explode(F.array_distinct(terms)).alias("term")


def _representative_entities(mentions: DataFrame) -> DataFrame:
    """Each `row` with one `entity` of each class in it, and the documents `with_entity`."""
    placed = mentions.select("row", "entity").distinct()
    counted = placed.groupBy("entity").agg(
        F.count("*").alias("with_entity"), _row_set_digest()
    )
    chosen = counted.groupBy("with_entity", "rows").agg(F.min("entity").alias("entity"))
    return join_lookup(placed, chosen.drop("rows"), "entity")


def _with_term_classes(held: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `with_term`, and a `class` for the equally common terms that the same rows hold."""
    sets = held.groupBy("term").agg(_row_set_digest()).join(vocabulary, "term")
    classes = sets.select(
        "term", "with_term", F.xxhash64("rows", "with_term").alias("class")
    )
    return join_lookup(held, classes, "term")


def _row_set_digest() -> Column:
    """Aggregate: a digest of the distinct `row`s."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2))
    ).alias("rows")


@dataclass(frozen=True)
class _DisclosureChecks:
    """Tests on rows that have `with_entity` and `with_term`, in a corpus of `documents`."""

    documents: int
    policy: SanitisationPolicy

    def is_too_much(self, chance_given_term: Column) -> Column:
        """Whether knowing that the entity has this chance tells too much of it."""
        information = F.log(self.documents / F.col("with_entity"))
        disclosed = information + F.log(chance_given_term)
        return (disclosed > 0) & (
            disclosed >= self.policy.most_disclosure * information
        )

    def is_risky(self, together: Column) -> Column:
        """Whether the term discloses too much, given the documents it shares with the entity."""
        missing = F.greatest(self.policy.least_documents - together, F.lit(0))
        return self.is_too_much(together / (F.col("with_term") + missing))


def _find_risky_classes(
    classed: DataFrame, entities: DataFrame, disclosure: _DisclosureChecks
) -> DataFrame:
    """Each `row`'s risky term `class`es, with the documents `with_entity` of the commonest victim.

    That entity has the least information, so a stem that is safe for it is safe for the others.
    """
    paired = tiled_join(save_step(classed.drop("term").distinct()), entities, "row")
    # A pair is not counted if it would be safe even with all the meetings that it could have.
    meetings = save_step(
        paired.where(disclosure.is_risky(F.least("with_entity", "with_term")))
    )
    pairs = meetings.groupBy("entity", "with_entity", "class", "with_term").count()
    risky = pairs.where(disclosure.is_risky(F.col("count"))).select("entity", "class")
    found = join_lookup(meetings, risky, risky.columns, "left_semi")
    return found.groupBy("row", "class").agg(F.max("with_entity").alias("with_entity"))


def _apply_redactions(texts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes`, of which every row of `texts` has at least one."""
    in_order = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = changes.withColumn("done_until", F.zeroifnull(F.max("end").over(earlier)))
    listed = placed.groupBy("row").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "kind", "done_until", "new"))
        ).alias("changes"),
        F.max("end").alias("last_end"),
    )

    def rewritten(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            count = F.greatest(end - start, F.lit(0)).cast("int")
            return F.array_join(F.slice(characters, start.cast("int") + 1, count), "")

        def up_to_end_of(change: Column) -> Column:
            replaced = F.concat(
                between(change["done_until"], change["start"]), change["new"]
            )
            return F.when(change["end"] > change["done_until"], replaced)

        rest = between(F.col("last_end"), F.size(characters))
        return F.concat(F.array_join(F.transform("changes", up_to_end_of), ""), rest)

    # A substring would walk the text from its start for every change. The lambda splits it once.
    text = F.transform(F.array(F.split("text", "")), rewritten)[0]
    spans = F.transform(
        "changes", lambda change: change.dropFields("done_until", "new")
    )
    return texts.join(listed, "row").select(
        "doc_id", text.alias("text"), spans.alias("spans")
    )
