"""Secret detection in text, including credentials identifiable only from nearby matches.

A username, host or short password is a weak signal alone, but close together they indicate a
credential. Regexes match the individual parts, and an interval join links complementary matches.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from horma.runtime import settle_as_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MATCH_ALL_PATTERN = ""


@dataclass(frozen=True)
class Rule:
    """A Java regex for one kind of credential part. Matches are leftmost and non-overlapping.

    If the `conclusive` pattern is set, matches that start with it are always reported and all
    others are discarded. Otherwise, matches are low-confidence and reported only when linked.
    Two matches can link if each one's `role` appears in the other's `completed_by`.
    """

    kind: str
    pattern: str
    role: str | None = None
    completed_by: tuple[str, ...] = ()
    conclusive: str | None = None


_ASSIGN_OP_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_PLAIN = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PATTERN = _SECRET_NAME + _ASSIGN_OP_PATTERN + _PLAIN

# Other values extend to the closing quote or, if unquoted, to whitespace or the next key-value pair.
_VALUE_END_PATTERN = r"""[\s"'<>]|[;&,][\w ]{1,20}=|\z"""
_QUOTED_PATTERN = r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')"""
_PASSWORD_PATTERN = (
    rf"(?:{_SECRET_NAME}{_ASSIGN_OP_PATTERN}+(?!{_PLAIN}{{12,}}+(?:{_VALUE_END_PATTERN}))"
    rf"|(?i:pwd|passphrase){_ASSIGN_OP_PATTERN})"
    rf"(?:{_QUOTED_PATTERN}|(?:(?!{_VALUE_END_PATTERN}).)++)"
)

# A URL like scheme://user:password@host produces three separate matches.
_IN_LOGIN = r"""[^\s/"'<>]"""
_IN_USER = r"""[^\s/"'<>:]"""
_URL_PASSWORD_PATTERN = rf"(?<=:)(?<=://{_IN_USER}{{0,256}}:){_IN_LOGIN}+(?=@)"
_USER_PATTERN = (
    rf"(?i:user(?:[_ ]?name|[_ ]?id)?|login|(?:client|app|key|account)_?s?id){_ASSIGN_OP_PATTERN}"
    rf"[\w.@+-]{{2,}}+|(?<=://){_IN_USER}++(?=:{_IN_LOGIN}*@)"
)
_URL_PATTERN = (
    rf"(?:(?<![\w+.-])[a-z][a-z0-9+.-]{{1,20}}://|(?<=@)(?<=://{_IN_LOGIN}{{1,512}}@))"
    rf"""(?!{_IN_LOGIN}*@)[^\s"'<>]++"""
)
_HOST_PATTERN = (
    rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGN_OP_PATTERN}[\w-]++[.:][\w.:/-]++"
)
_MIXED_CHARS_LOOKAHEAD = (
    r"(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*+\d)(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
)
_RANDOM_KEY_PATTERN = (
    rf"(?<![A-Za-z0-9+/]){_MIXED_CHARS_LOOKAHEAD}[A-Za-z0-9+/]++={{0,2}}"
)

RULES = (
    Rule(
        "assign",
        f"{_ASSIGNMENT_PATTERN}+",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        f"{_ASSIGNMENT_PATTERN}{{12}}",
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", IDENTIFIER, (SECRET,), MATCH_ALL_PATTERN),
    # A hex string next to an endpoint is far more likely to be a checksum than a secret.
    Rule("hex", "[0-9a-f]{16,}", SECRET, (IDENTIFIER,), MATCH_ALL_PATTERN),
    Rule(
        "password",
        f"{_PASSWORD_PATTERN}|{_URL_PASSWORD_PATTERN}",
        SECRET,
        (IDENTIFIER, ENDPOINT),
    ),
    Rule("key", _RANDOM_KEY_PATTERN, SECRET, (IDENTIFIER, ENDPOINT)),
    Rule("user", _USER_PATTERN, IDENTIFIER, (SECRET,)),
    Rule("endpoint", f"{_URL_PATTERN}|{_HOST_PATTERN}", ENDPOINT, (SECRET,)),
)

# A blank line or a [section] header of a configuration file starts a new scope.
SCOPE_BREAK = Rule("break", r"\n[ \t\r]*+(?:\n|\[[\w .-]++\])")

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 256
) -> DataFrame:
    """Scan each document's full `text` for credentials and return its `doc_id` and `findings`.

    Each finding has a `kind`, `start` and exclusive `end` offsets in code points, a `conclusive`
    flag, and the start offsets of its `partners`. Partners are complementary, non-overlapping
    matches in the same scope and within `reach` code points. Findings are sorted by start, then rule.

    Null or empty texts have no findings. Rows with null or duplicate IDs each get the findings for
    their own text. Other columns are ignored, and empty input returns no rows.
    """
    rules = [*rules, SCOPE_BREAK]
    keyed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    matches = settle_as_table(
        _locate_matches(
            keyed_docs.select(*_ROW_KEY_COLUMNS, inline(_find_matches(rules))), rules
        )
    )

    finding = struct("start", "rule", "end", "kind", "conclusive", "partners")
    sorted_findings = sort_array(collect_list(finding))
    doc_findings = (
        _select_findings(matches, reach)
        .groupBy(col("doc_id").alias("found_id"), col("text_hash").alias("found_hash"))
        .agg(
            transform(sorted_findings, lambda x: x.dropFields("rule")).alias("findings")
        )
    )
    join_condition = [
        col("doc_id").eqNullSafe(doc_findings.found_id),
        col("text_hash") == doc_findings.found_hash,
    ]
    return keyed_docs.join(doc_findings, join_condition, "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _find_matches(rules: Sequence[Rule]) -> Column:
    """Find all matches in `text`, running rules that depend on a secret only if another rule matched."""
    scans = {
        rule_index: _match_rule(rule_index, rule)
        for rule_index, rule in enumerate(rules)
    }
    primary_scans = [
        scans.pop(rule_index)
        for rule_index, rule in enumerate(rules)
        if rule.conclusive is not None
        or rule.role == SECRET
        or set(rule.completed_by) - {SECRET}
    ]

    def add_dependent_matches(primary_matches: Column) -> Column:
        return when(size(primary_matches) > 0, concat(primary_matches, *scans.values()))

    return transform(array(concat(*primary_scans)), add_dependent_matches)[0]


def _match_rule(rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches, each with its length and the length of the preceding gap."""

    def build_match_struct(pair: Column, index: Column) -> Column:
        match = pair["match"]
        is_conclusive = lit(
            rule.conclusive is not None and match.rlike(f"^(?:{rule.conclusive})")
        )
        return struct(
            lit(rule_index).alias("rule"),
            index.alias("index"),
            length(pair["gap"]).alias("gap"),
            length(match).alias("length"),
            is_conclusive.alias("conclusive"),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        pairs = zip_with(
            gaps,
            matches,
            lambda gap, match: struct(gap.alias("gap"), match.alias("match")),
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct)).otherwise(
            array()
        )

    return transform(
        array(regexp_extract_all("text", lit(rule.pattern), 0)), with_gaps
    )[0]


def _locate_matches(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute match offsets from running sums of gaps and lengths, and assign each match a scope."""

    def lookup_by_rule(values: list) -> Column:
        return lit(values)[col("rule")]

    rule_window = Window.partitionBy(*_ROW_KEY_COLUMNS, "rule").orderBy("index")
    is_break = col("rule") == rules.index(SCOPE_BREAK)
    kind = lookup_by_rule([rule.kind for rule in rules])
    is_eligible = col("conclusive") | lookup_by_rule(
        [rule.conclusive is None for rule in rules]
    )
    role = lookup_by_rule([rule.role or "" for rule in rules])
    completed_by = lookup_by_rule([list(rule.completed_by) for rule in rules]).cast(
        "array<string>"
    )
    return (
        matches.distinct()
        .repartition(*_ROW_KEY_COLUMNS)
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_break).over(
                Window.partitionBy(_ROW_KEY_COLUMNS).orderBy("start")
            ),
        )
        .where(is_eligible & ~is_break)
        .withColumns({"kind": kind, "role": role, "completed_by": completed_by})
        .drop("index", "gap", "length")
    )


def _select_findings(matches: DataFrame, reach: int) -> DataFrame:
    """Return the matches that are conclusive or linked, along with their partners.

    The interval join uses bins of width `reach`. Each match is replicated to every bin that its
    span, extended by `reach`, touches. A rule's matches don't overlap, so bins stay small no matter
    how many matches the text contains.
    """
    first_bin = floor(col("start") / reach)
    last_bin = floor(col("end") / reach) + 1
    binned = matches.withColumn("stretch", explode(sequence(first_bin, last_bin)))
    gap = expr("greatest(other.start - part.end, part.start - other.end)")
    linked = binned.alias("part").join(
        binned.alias("other"),
        [
            *(
                expr(f"part.{key} <=> other.{key}")
                for key in [*_ROW_KEY_COLUMNS, "scope", "stretch"]
            ),
            gap.between(0, reach),
            array_contains("part.completed_by", col("other.role")),
            array_contains("other.completed_by", col("part.role")),
        ],
        "left",
    )
    return (
        linked.groupBy(
            [
                f"part.{name}"
                for name in [
                    *_ROW_KEY_COLUMNS,
                    "rule",
                    "kind",
                    "start",
                    "end",
                    "conclusive",
                ]
            ]
        )
        .agg(sort_array(collect_set("other.start")).alias("partners"))
        .where(col("conclusive") | (size("partners") > 0))
    )
