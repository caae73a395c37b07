"""Find personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities. Following
information-theoretic sanitisation (Sánchez and Batet, "C-sanitized"), a word beside an entity
discloses it as far as knowing the word settles which entity is meant: the entity's
information content less its pointwise mutual information with the word, which is
``-log2 p(entity | word)``, is what stays unknown. Both are estimated from the whole corpus.
Words that leave at most ``HINT_BITS`` unknown are generalised, and those that leave at most
``REVEAL_BITS`` are removed, wherever they stand in the documents that hold the entity: there
they would give it away after it is blanked out. Other documents are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import identified
from shopflow.llm.spans import blank_out, find_spans, of_kind
from shopflow.session import checkpoint_root

HINT_BITS, REVEAL_BITS = 1.0, 0.4
MIN_CONTEXTS = 2  # different surroundings of an entity that a word must go with
REACH = 60  # characters to either side of an entity that count as its surroundings
BROADCAST_ROWS = 200_000

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NO_LETTERS = r"[^\p{L}]+"
KINDS = ("email", "ip", "card", "phone", "hint", "reveal")


def find_personal_data(docs: DataFrame, min_contexts: int = MIN_CONTEXTS, hint_bits: float = HINT_BITS,
                       reveal_bits: float = REVEAL_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document (id, version): ``base`` and ``spans``, arrays of (rank, kind, start, end).

    ``base`` has the kinds email, ip, card and phone; ``spans`` has them too, and the words
    that disclose an entity, as hint or reveal. Both are in order of kind, then start. A null
    text has no spans. ``version`` is a hash of the text; rows that repeat id and text are
    one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = identified(docs, id_col, text_col)
    entities = (texts.withColumn("found", _entities(F.col("text")))
                .select("id", "version", F.transform("found", lambda s: F.struct(
                    s["rank"], s["kind"], s["start"], s["end"])).alias("base"),
                    F.transform("found", lambda s: _surroundings(F.col("text"), s)).alias("seen"),
                    F.when(F.size("found") > 0, F.array_distinct(F.filter(
                        F.split(F.lower("text"), NO_LETTERS), lambda w: F.length(w) > 2))).alias("words"))
                .dropDuplicates(["id", "version"]).checkpoint())
    words = _disclosing_words(texts, entities, min_contexts, hint_bits, reveal_bits)
    if words is None:
        return entities.select("id", "version", "base", F.col("base").alias("spans"))
    added = F.filter(F.concat(*[of_kind(k, KINDS.index(k), find_spans(F.col("text"), _any_of(F.col(k))))
                                for k in ("hint", "reveal")]),
                     lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (b["end"] > w["start"])))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])
    extra = (texts.join(words, same(texts, words)).select(texts["*"], "hint", "reveal")
             .dropDuplicates(["id", "version"]))
    extra = extra.join(entities, same(extra, entities)).select(extra["id"], extra["version"], added.alias("added"))
    return (entities.join(extra, same(entities, extra), "left")
            .select(entities["id"], entities["version"], "base",
                    F.when(F.col("added").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "added"))).alias("spans")))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``; words that hint
    at it become ``[word]``, and words that reveal it are removed."""
    found = find_personal_data(docs, id_col=id_col, text_col=text_col, **options)
    return blank_out(docs, found, id_col, text_col, "spans", lambda kind: F.when(kind == "reveal", "").when(
        kind == "hint", "[word]").otherwise(F.concat(F.lit("["), kind, F.lit("]"))))


def _entities(text: Column) -> Column:
    """Array of (rank, kind, start, end, match) of valid entities, by kind and start."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    byte = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
    checks = (
        ("email", find_spans(text, EMAIL, "@"), lambda m: F.lit(True)),
        ("ip", find_spans(text, IP, "."), lambda m: m.rlike(rf"^{byte}(?:\.{byte}){{3}}$")),
        ("card", find_spans(text, CARD), lambda m: F.length(digits(m)).between(16, 19) & _luhn(digits(m))),
        ("phone", find_spans(text, PHONE, "+"), lambda m: F.length(digits(m)).between(8, 15)))
    return F.concat(*[_kept(kind, found, valid) for kind, found, valid in checks])


def _kept(kind: str, found: Column, valid) -> Column:
    return F.transform(F.filter(found, lambda s: valid(s["match"])), lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, less 9 if over 9; the sum ends in 0."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _surroundings(text: Column, span: Column) -> Column:
    """(entity, context, words) of a span: the whole words within reach, in lower case."""
    before = F.split(F.lower(F.substring(text, F.greatest(span["start"] - REACH, F.lit(0)) + 1,
                                         F.least(span["start"], F.lit(REACH)))), NO_LETTERS)
    after = F.split(F.lower(F.substring(text, span["end"] + 1, F.lit(REACH))), NO_LETTERS)
    # The outermost words may be cut off.
    words = F.concat(F.slice(before, 2, F.size(before)), F.slice(after, 1, F.greatest(F.size(after) - 1, F.lit(0))))
    words = F.filter(words, lambda w: F.length(w) > 2)
    return F.struct(F.xxhash64(span["kind"], F.lower(span["match"])).alias("entity"),
                    F.xxhash64(words).alias("context"), F.array_distinct(words).alias("words"))


def _disclosing_words(texts: DataFrame, entities: DataFrame, min_contexts: int, hint_bits: float,
                      reveal_bits: float) -> DataFrame | None:
    """(id, version, hint, reveal): each document's disclosing words; None if there are none."""
    near = (entities.select("id", "version", F.inline("seen"))
            .select("id", "version", "entity", "context", F.explode("words").alias("word")))
    seen = entities.select("id", "version", F.inline("seen"))
    known = seen.groupBy("entity").agg(F.countDistinct("context").alias("n")).where(F.col("n") >= min_contexts)
    beside = _words_beside(entities, known.select("entity"))
    # Copies of a document show an entity in the same surroundings, and count as one sighting.
    # A word that stands near the entity in enough surroundings may do so in one document.
    close = (near.groupBy("entity", "word").agg(F.countDistinct("context").alias("close"))
             .where(F.col("close") >= min_contexts))
    pairs = (beside.groupBy("entity", "word")
             .agg(F.countDistinct("contexts").alias("contexts"), F.count("*").alias("together"))
             .join(close, ["entity", "word"], "left")
             .where((F.col("contexts") >= min_contexts) | F.col("close").isNotNull()).drop("close"))
    # A word beside other entities in too many documents cannot disclose this one, however
    # often it stands elsewhere: common words need not be counted over the corpus.
    around = entities.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("around"))
    pairs = (pairs.join(around, "word").where(-F.log2(F.col("together") / F.col("around")) <= hint_bits)
             .drop("around").checkpoint())
    words = pairs.select("word").distinct()
    count = words.count()
    if not count:
        return None
    # A small word list is sent to all tasks; a large one is joined by a shuffle.
    words = F.broadcast(words) if count <= BROADCAST_ROWS else words
    documents = (texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), NO_LETTERS))).alias("word"))
                 .join(words, "word").groupBy("word").agg(F.count("*").alias("documents")))
    unknown = -F.log2(F.least(F.col("together") / F.col("documents"), F.lit(1.0)))
    disclosing = (pairs.join(documents, "word").select("entity", "word", unknown.alias("unknown"))
                  .where(F.col("unknown") <= hint_bits))
    chosen = lambda condition: F.sort_array(F.collect_list(F.when(condition, F.col("word"))))
    lists = (beside.join(disclosing, ["entity", "word"])
             .groupBy("id", "version", "word").agg(F.min("unknown").alias("unknown"))
             .groupBy("id", "version").agg(chosen(F.col("unknown") > reveal_bits).alias("hint"),
                                           chosen(F.col("unknown") <= reveal_bits).alias("reveal")).checkpoint())
    # Few documents have such words, as a rule: then the texts need not be shuffled to meet them.
    return F.broadcast(lists) if lists.count() <= BROADCAST_ROWS else lists


def _words_beside(entities: DataFrame, chosen: DataFrame) -> DataFrame:
    """(id, version, entity, contexts, word): all words of the documents that hold a ``chosen``
    entity; ``contexts`` is a hash of the entity's surroundings in the document."""
    held = (entities.select("id", "version", F.inline("seen")).join(chosen, "entity").groupBy("id", "version", "entity")
            .agg(F.xxhash64(F.sort_array(F.collect_set("context"))).alias("contexts")))
    texts = entities.select(F.col("id").alias("text_id"), F.col("version").alias("text_version"), "words")
    return (held.join(texts, F.col("id").eqNullSafe(F.col("text_id")) & (F.col("version") == F.col("text_version")))
            .select("id", "version", "entity", "contexts", F.explode("words").alias("word")))


def _any_of(words: Column) -> Column:
    """A pattern for any of the words, as whole words in any case; it matches nothing if there are none."""
    return F.when(F.size(words) > 0, F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"),
                                              F.lit(r")(?!\p{L})"))).otherwise(F.lit(r"(?!)"))
