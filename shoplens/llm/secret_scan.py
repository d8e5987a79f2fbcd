"""Find credentials in documents by regular expressions and a trigram index.

The index says which trigrams occur in which document. Every rule is a regular
expression from which follows what a match must contain: a Boolean query over
trigrams, such as "``aki`` and ``kia``" for a key that begins with ``AKIA``. The
postings of these trigrams are intersected, and only documents that satisfy a
rule's query are searched with its expression. A rule without such trigrams, like
"32 hexadecimal digits", is tried on every text. So new rules can be run over an
index written earlier without reading the texts of documents that can't match.

Postings lie next to their documents: each written file covers the documents of
one task, sorted by trigram, so a query reads a few pages of every file and building
the index shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import materialize

MOST_STRINGS = 64  # alternatives followed while deriving what a match must contain
BLOCK = 1000
Query = list[list[list[str]]]  # all of these hold: at least one of these: all of these trigrams occur


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and don't overlap; those whose ``value`` group is too short are dropped.

    ``pattern`` may only use what Java and Python read alike.
    """

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published forms of private keys, access tokens and web addresses with a password.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]{5,}"),
    Rule("login", r"[a-z]{2,10}://[A-Za-z0-9_.-]{1,64}:[A-Za-z0-9_.!$%&*+=-]{1,64}@"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(parsed) -> set[str] | None:
    """Every string that a parsed expression can match, or None if there are too many."""
    found = {""}
    for op, arg in parsed:
        name, options = str(op), None
        if name == "LITERAL":
            options = {chr(arg)}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            options = {chr(code) for _, code in arg}
        elif name == "BRANCH":
            parts = [_strings(part) for part in arg[1]]
            options = None if None in parts else set().union(*parts)
        elif name == "SUBPATTERN":
            options = _strings(arg[3])
        elif name == "MAX_REPEAT" and arg[1] == 1:
            options = _strings(arg[2])
            if options is not None and arg[0] == 0:
                options = options | {""}
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> Query:
    """What any text with a match contains, in lower case; empty if that can't be said in trigrams.

    Neighbouring parts of the expression with few possible strings are joined.
    Trigrams with white space are left out, as the index has none.
    """
    runs, run = [], {""}
    for part in regex_parser.parse(pattern):
        options = _strings([part])
        if options is None or len(run) * len(options) > MOST_STRINGS:
            runs.append(run)
            run = options or {""}
        else:
            run = {a + b for a in run for b in options}
    query = []
    for run in [*runs, run]:
        grams = [sorted({s[i:i + 3] for i in range(len(s) - 2) if s[i:i + 3].isascii() and " " not in s[i:i + 3]})
                 for s in map(str.lower, run)]
        if all(grams):  # what asks for more than another alternative adds nothing
            query.append(sorted(g for g in grams if not any(set(other) < set(g) for other in grams)))
    return query


def trigram_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of a corpus: one row (gram, doc_id) for every trigram of visible ASCII characters in a text.

    Letters are in lower case. A document's words are made distinct first, which
    halves the work. Null and empty texts have no rows; documents that share an id share their rows.
    """
    words = F.array_distinct(F.split(F.lower(F.col(text)), "[^!-~]+"))
    grams = F.array_distinct(F.regexp_extract_all(F.array_join(words, " "), F.lit("(?=([!-~]{3}))"), F.lit(1)))
    rows = docs.select(F.explode(grams).alias("gram"), F.col(doc_id).alias("doc_id"))
    return materialize(rows.sortWithinPartitions("gram", "doc_id"), "trigram-index")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies. Rules without a query are left out."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    asked = sorted({g for query in queries.values() for any_of in query for all_of in any_of for g in all_of})
    held = index.where(F.col("gram").isin(asked)).groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))

    def satisfied(query: Query) -> Column:
        occur = lambda grams: reduce(Column.__and__, [F.array_contains("grams", g) for g in grams])
        return reduce(Column.__and__, [reduce(Column.__or__, map(occur, any_of)) for any_of in query])

    none = F.lit(None).cast("string")
    kinds = F.array_compact(F.array(none, *[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def running_totals(sizes: Column) -> Column:
    """Each element of an array of longs plus all before it. In blocks, so that a long array is not copied per element."""
    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<long>"), lambda done, size: F.concat(
            done, F.array(size + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))

    starts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK))).otherwise(
        F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: totals(F.slice(sizes, start, BLOCK)))
    ends = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
    return F.flatten(F.zip_with(blocks, ends, lambda block, end: F.transform(
        block, lambda total: total + end - F.element_at(block, -1))))


def matches(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches in a text: array of (start, place, end, kind), in characters, ``end`` exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    # What lies between matches tells where they are.
    steps = F.zip_with(found, F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)),
                       lambda match, gap: (F.length(gap) + F.length(match)).cast("long"))
    spans = F.zip_with(found, running_totals(steps), lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), F.lit(place).alias("place"), end.alias("end"),
        F.lit(rule.kind).alias("kind")))
    long_enough = F.zip_with(spans, values, lambda span, value: F.when(F.length(value) >= rule.shortest, span))
    return F.array_compact(long_enough)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, index: DataFrame | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, found.

    ``found`` lists the secrets as (start, place, end, kind), in order of their
    start and then of the rules. ``index`` is an index written earlier for the
    same documents; without one it is built. A null text counts as empty, texts
    of any length are searched whole, and repeated rows are searched each. Other
    columns are ignored, and an empty table gives no rows.
    """
    # Written first, so that Spark knows its size: it is sent to all tasks if small, else joined by key.
    chosen = materialize(candidates(index or trigram_index(docs, doc_id, text), rules).withColumnRenamed(
        "doc_id", "__candidate"), "secret-candidates")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("__candidate")), "left")
    body, none = F.col("text"), F.array().cast("array<struct<start:long,place:int,end:long,kind:string>>")
    found = []
    for place, rule in enumerate(rules):
        tried = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(tried & body.rlike(rule.pattern), matches(body, rule, place)).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("found"))


def spelled(found: Column) -> Column:
    """Found secrets as one string of kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
