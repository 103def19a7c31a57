"""Personal data in texts: spans proposed by patterns, confirmed by checksums, weighed by context.

All work is done by Spark's own functions. The patterns use possessive
repeats and anchors, so that a text of any length is scanned once. Positions
are found by splitting the text at the matches and adding up the lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, found: string, before: string>"

# Countries by the length of their bank account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
# An account ends where its country says, so that a word in capitals after it stays outside. Other countries may have any length.
IBAN = "|".join([
    *(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + f" ?[A-Z0-9]{{{length % 4}}}" * (length % 4 > 0)
      for length, countries in IBAN_LENGTHS.items()),
    f"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}})?",
])

# A local part starts where none of its characters stands before it, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
    "account": r"(?<![0-9+.-])(?<![0-9] )[0-9]{8,12}(?![0-9]|[ .-][0-9])",
}
# A cheap test that every text with a match passes.
HINTS = {
    "email": "text like '%@%'",
    "ip": r"text rlike r'[0-9]\.[0-9]++\.[0-9]++\.[0-9]'",
    "card": "text rlike r'[0-9](?:[ -]?+[0-9]){12}'",
    "phone": "text like '%+%'",
    "iban": "text rlike '[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}'",
    "account": "text rlike '[0-9]{8}'",
}
DIGITS = "regexp_replace(s.found, '[^0-9]', '')"
LUHN = (
    f"aggregate(sequence(1, length({DIGITS})), 0L, (sum, i) -> sum + "
    f"(cast(substr({DIGITS}, -i, 1) as int) * (2 - i % 2) div 10) + "
    f"(cast(substr({DIGITS}, -i, 1) as int) * (2 - i % 2) % 10)) % 10 = 0"
)
MOD97 = (
    "aggregate(split(regexp_replace(substr(s.found, 5) || substr(s.found, 1, 4), ' ', ''), '(?<=.)'), 0, (r, c) -> "
    "case when c = '' then r when c between '0' and '9' then (r * 10 + int(c)) % 97 "
    "else (r * 100 + ascii(c) - 55) % 97 end) = 1"
)
CHECKS = {
    "email": "true",
    "ip": "forall(split(s.found, '[.]'), p -> p rlike '^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$')",
    "card": f"length({DIGITS}) <= 19 and {LUHN}",
    "phone": f"length({DIGITS}) between 9 and 15",
    "iban": MOD97,
    "account": "true",
}
# How sure a span is by itself; checksums speak for cards and bank accounts.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "account": 0.3}
CONTEXT_CHARS = 40
CONTEXT_MATCHES = 8  # of at least five characters each
RUN = 64
CONTEXT_GAIN = 0.3
CONTEXT_FOR = (
    r"(?i)\b(e-?mail|mail|contact|kontakt|contacto|phone|tel|call|mobile|telefon|teléfono|card|visa|karte|carte|"
    r"tarjeta|account|konto|compte|cuenta|iban|passport|ssn|address|adresse)\b"
)
CONTEXT_AGAINST = r"(?i)\b(version|release|isbn|order|invoice|example|section)\b"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once even if functions over arrays use it for every element."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column, levels: int = 2) -> Column:
    """For every element of an array the sum of those before it.

    Adding to an array copies it, so only short runs are added up element by element, and
    then the totals of the runs in the same way: the time grows in proportion to the array.
    """

    def add(state: Column, x: Column) -> Column:
        return F.struct((state["sum"] + x).alias("sum"), F.concat(state["before"], F.array(state["sum"])).alias("before"))

    def short(run: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(run, start, add, lambda state: state["before"])

    def long(numbers: Column) -> Column:
        last = F.greatest(F.floor((F.size(numbers) - 1) / RUN), F.lit(0)).cast("int")
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * RUN + 1, RUN))
        return _bound(runs, lambda runs: F.flatten(F.zip_with(
            F.transform(runs, short),
            _running_sums(F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda a, b: a + b)), levels - 1),
            lambda sums, start: F.transform(sums, lambda x: x + start),
        )))

    return _bound(numbers, long) if levels else short(numbers)


def _matches(kind: str) -> Column:
    """All matches of a kind in the column ``text``: positions, the match, and the characters before it."""
    pattern = PATTERNS[kind]
    pieces = F.split("text", pattern, -1)
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    matches = F.filter(
        F.arrays_zip(pieces.alias("piece"), found.alias("found")), lambda m: m["found"].isNotNull()
    )

    def before(matches: Column, m: Column, i: Column) -> Column:
        # A match has five characters or more, so a few of them and what lies between reach back far enough.
        near = F.slice(matches, F.greatest(i - CONTEXT_MATCHES, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT_MATCHES)))
        text = F.concat(F.array_join(F.transform(near, lambda n: F.concat(n["piece"], n["found"])), ""), m["piece"])
        return F.right(text, F.lit(CONTEXT_CHARS))

    def place(matches: Column) -> Column:
        starts = _running_sums(F.transform(matches, lambda m: F.length(m["piece"]) + F.length(m["found"])))
        return _bound(starts, lambda starts: F.transform(matches, lambda m, i: F.struct(
            (F.get(starts, i) + F.length(m["piece"])).alias("start"),
            (F.get(starts, i) + F.length(m["piece"]) + F.length(m["found"])).alias("end"),
            m["found"].alias("found"), before(matches, m, i).alias("before"),
        )))

    return F.when(F.expr(HINTS[kind]), _bound(matches, place)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _scored(kind: str) -> str:
    """SQL for the confirmed spans of a kind, each with the score that its context gives it."""
    score = (
        f"{SCORES[kind]}D + if(s.before rlike r'{CONTEXT_FOR}', {CONTEXT_GAIN}D, 0D)"
        f" - if(s.before rlike r'{CONTEXT_AGAINST}', {CONTEXT_GAIN}D, 0D)"
    )
    return (
        f"transform(filter({kind}, s -> {CHECKS[kind]}), s -> named_struct('kind', '{kind}', 'start', s.start, "
        f"'end', s.end, 'score', greatest(0D, least(1D, {score}))))"
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_score: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of kind, start, end and score.

    Positions count code points, the end is exclusive; spans are in the order of
    ``PATTERNS``, then by start. E-mail and IP addresses, cards and phone numbers
    always stay, with a score that tells how much their context supports them;
    bank accounts (``iban``) and plain account numbers (``account``) stay from
    ``least_score`` on. A null or empty text has no spans.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matched = texts.select("doc_id", "text", *[_matches(k).alias(k) for k in PATTERNS])
    spans = "concat(" + ", ".join(_scored(k) for k in PATTERNS) + ")"
    kept = f"filter({spans}, s -> s.kind not in ('iban', 'account') or s.score >= {least_score})"
    return matched.select("doc_id", F.expr(kept).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, all spans, and a digest of the four basic kinds."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    basic = "filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
          for k in ("email", "ip", "card", "phone")],
        F.sha2(F.expr(joined.format(basic)), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )
