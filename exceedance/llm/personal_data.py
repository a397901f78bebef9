r"""Personal data in texts: strict patterns, plus spans chosen by boosted trees.

Emails, IP addresses, card numbers and international phone numbers have formats that can
be checked, and every checked match is reported. A looser generator proposes digit groups
and letter-digit tokens, and overlapping readings of each group, as a year or a count may
stand beside a phone number. Boosted trees weigh the format of each proposal and the words
before it. A threshold calibrated for precision on held-out examples, and the better chance
where proposals overlap, select ``number`` (phone or identity numbers) and ``secret``
(credentials).

Everything is a column expression on the document's row: nothing is shuffled.

The patterns use possessive loops and start only where a run starts (or where the previous
match ended, ``\G``). They find what their plain forms find, in time that grows with the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.boosting import fit_trees
from exceedance.llm.staging import read_text_table

KINDS = ("email", "ip", "card", "phone", "number", "secret")

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Seven or more digits in groups, or a token of twelve or more characters with a digit.
PROPOSED = (
    r"(?:(?<![0-9][ ().-]{0,2})|(?<=[A-Za-z.+][0-9]{1,12}[ ().-]{1,2}))(?<![0-9A-Za-z.+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
    r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
)

TRAINING_EXAMPLES = 6_000
LEAST_PRECISION = 0.99
#: Characters before a proposal that count as its context.
CONTEXT = 24
#: Longer rows of digit groups are tables, not a phone or identity number with others beside it.
MOST_DIGITS = 24
#: Characters in each of the parts from which a redacted text is put together.
PART = 1024


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Every pass doubles the reach, so n values take log2(n) passes."""
    steps = F.array(*[F.lit(2**k) for k in range(31)])

    def passes(v: Column) -> Column:
        def once(sums: Column, step: Column) -> Column:
            return F.transform(sums, lambda x, i: F.when(i >= step, combine(x, F.get(sums, i - step))).otherwise(x))

        needed = F.ceil(F.log2(F.greatest(F.size(v), F.lit(1)))).cast("int")
        return F.aggregate(F.slice(steps, 1, needed), v, once)

    return _with(values, passes)


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with code-point offsets: array of (start, end, value, before).

    ``before`` is the end of the text in front of a match, back to the start of the previous match.
    """

    def located(pieces: Column) -> Column:
        # There is one more piece than matches; the text after the last match is not needed.
        found, between = pieces["found"], F.slice(pieces["between"], 1, F.size(pieces["found"]))
        lengths = F.zip_with(found, between, lambda f, b: F.length(f) + F.length(b))
        ends = _running(lengths, lambda x, y: x + y)
        previous = F.concat(F.array(F.lit("")), found)
        rows = F.arrays_zip(found.alias("found"), between.alias("between"), ends.alias("end"), F.slice(previous, 1, F.size(found)).alias("previous"))
        return F.transform(
            rows,
            lambda r: F.struct(
                (r["end"] - F.length(r["found"])).alias("start"),
                r["end"].alias("end"),
                r["found"].alias("value"),
                F.right(F.concat(F.right(r["previous"], F.lit(CONTEXT)), r["between"]), F.lit(CONTEXT)).alias("before"),
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between")), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def worth(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(12, 19) & _luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }[kind]


def _checked(text: Column, kind: str) -> Column:
    pattern, needs = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, ""), "phone": (PHONE, "+")}[kind]
    return F.when(F.contains(text, F.lit(needs)), F.filter(_matches(text, pattern), _valid(kind)))


_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"
_SPAN = "struct<start:int,end:int,value:string,f:array<double>>"

#: What the trees look at: of the value, and of the text before it.
FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "length": lambda v, b: F.length(v),
    "digits": lambda v, b: F.length(_digits(v)),
    "capitals": lambda v, b: F.length(F.regexp_replace(v, "[^A-Z]", "")),
    "digit_runs": lambda v, b: F.regexp_count(v, F.lit("[0-9]+")),
    "last_run": lambda v, b: F.length(F.regexp_extract(v, "[0-9]*$", 0)),
    "first_run": lambda v, b: F.length(F.regexp_extract(v, r"^\(?([0-9]*)", 1)),
    "dots": lambda v, b: F.regexp_count(v, F.lit(r"\.")),
    "joints": lambda v, b: F.regexp_count(v, F.lit("[_/+-]")),
    "parenthesis": lambda v, b: F.contains(v, F.lit(")")).cast("int"),
    "assigned": lambda v, b: b.rlike("[=:]\\s*[\"']?$").cast("int"),
    "phone_word": lambda v, b: b.rlike(r"(?i)\b(?:phone|tel|call|fax|mobile|ssn|social)\b").cast("int"),
    "secret_word": lambda v, b: b.rlike(r"(?i)(?:passw|pwd|secret|token|key|credential)").cast("int"),
}


def _features(value: Column, before: Column) -> list[Column]:
    return [f(value, before).cast("double").alias(name) for name, f in FEATURES.items()]


def training_examples(spark: SparkSession, n: int = TRAINING_EXAMPLES) -> DataFrame:
    """Made-up labelled examples: before, value, and personal (0 or 1).

    Formats and contexts are combined by hashes of the row number. Bare digit groups are
    personal in phone or identity formats, if the span holds just that number; letter-digit
    tokens are when random-looking and assigned to something or named as a secret.
    """
    def pick(salt: int, *options: str) -> str:
        return f"elt(1 + pmod(hash(id, {salt}), {len(options)}), {', '.join(options)})"

    def number(salt: int, width: int) -> str:
        return f"lpad(pmod(xxhash64(id, {salt}), {10**width}), {width}, '0')"

    prose = pick(1, "'of them and '", "'in the year '", "'a total of '", "'page '", "'reference '", "''", "'see table '", "'order '")
    phone_cue = pick(2, "'call '", "'my phone: '", "'tel '", "'mobile '", "'ssn '", "'reach me on '", "'and then '")
    secret_cue = pick(3, "'password='", "'secret: '", "'api_key = \"'", "'token=\"'", "'the key is '", "'pwd = '", "'auth: '")
    a3, b3, c4 = number(4, 3), number(5, 3), number(6, 4)
    phones = pick(7, f"concat('(', {a3}, ') ', {b3}, '-', {c4})", f"concat_ws('-', {a3}, {b3}, {c4})", f"concat_ws('-', {a3}, {number(8, 2)}, {c4})")
    secrets = pick(9, "substr(md5(string(id)), 1, 18)", "md5(string(id))", "translate(substr(base64(unhex(sha2(string(id), 256))), 1, 24), '=', '')", "concat('AKIA', upper(substr(md5(string(id)), 1, 16)))")
    figures = pick(
        10,
        f"concat_ws('-', 1900 + pmod(hash(id), 150), {number(11, 2)}, {number(12, 2)})",
        f"concat_ws('.', {number(13, 2)}, {number(14, 2)}, 1900 + pmod(hash(id), 150))",
        f"concat_ws('-', '978', {number(15, 1)}, {number(16, 4)}, {number(17, 4)}, {number(18, 1)})",
        f"concat_ws(' ', {number(19, 1)}, {a3}, {b3})",
        f"concat('3.', {number(20, 9)})",
        number(21, 9),
        number(22, 14),
        f"concat_ws('-', 1900 + pmod(hash(id), 100), 2000 + pmod(hash(id), 25))",
    )
    names = pick(
        23,
        f"concat('version', {number(24, 2)}, 'release')",
        f"concat('section_', {number(25, 1)}, '_paragraph')",
        f"concat('articles/', {number(26, 4)}, '/index')",
        f"concat('state-of-the-art-', {number(27, 4)})",
        f"concat('figure-', {number(28, 1)}, '-overview')",
    )
    # A number cut short, or taken together with another one beside it, is the wrong span.
    ragged = pick(
        29,
        f"concat_ws('-', {b3}, {c4})",
        f"concat_ws('-', {a3}, {b3})",
        f"concat(1900 + pmod(hash(id), 150), ' ', {phones})",
        f"concat({phones}, ' ', {number(30, 2)})",
        f"concat({phones}, ', ', {number(31, 1)})",
    )
    return spark.range(n).selectExpr(
        "id",
        f"elt(1 + id % 5, {phone_cue}, {secret_cue}, {prose}, {prose}, {phone_cue}) AS before",
        f"elt(1 + id % 5, {phones}, {secrets}, {figures}, {names}, {ragged}) AS value",
        "int(id % 5 < 2) AS personal",
    )


def fit_selector(spark: SparkSession, n: int = TRAINING_EXAMPLES) -> tuple[Callable, float]:
    """The trees' probability function and the lowest threshold of the wanted precision.

    Every fifth group of examples is held out to choose the threshold.
    """
    rows = training_examples(spark, n).select("id", "personal", *_features(F.col("value"), F.col("before")))
    held = F.pmod(F.hash("id"), F.lit(5)) == 0
    probability = fit_trees(rows.where(~held), list(FEATURES), "personal")
    names = list(FEATURES)
    scored = rows.where(held).select("personal", probability(lambda i: F.col(names[i])).alias("p")).orderBy(F.desc("p")).collect()
    threshold, right = 1.0, 0
    for i, row in enumerate(scored, 1):
        right += row["personal"]
        if right >= LEAST_PRECISION * i and (i == len(scored) or scored[i]["p"] < row["p"]):
            threshold = row["p"]
    return probability, max(threshold, 0.5)


def _readings(match: Column) -> Column:
    """Overlapping spans that one match may stand for: all of it and, for groups of digits, all but the first or last group."""
    start, end, value, before = (match[c] for c in ("start", "end", "value", "before"))
    head = F.regexp_extract(value, r"^\(?[0-9]+[ ().-]+(?=[0-9(])", 0)
    tail = F.regexp_extract(value, r"[ ().-]+[0-9]+$", 0)

    def span(first: Column, last: Column) -> Column:
        rest = F.substring(value, first + 1, F.length(value) - first - last)
        context = F.right(F.concat(before, F.left(value, first)), F.lit(CONTEXT))
        return F.struct((start + first).alias("start"), (end - last).alias("end"), rest.alias("value"), context.alias("before"))

    whole = span(F.lit(0), F.lit(0))
    parts = F.array(whole, span(F.length(head), F.lit(0)), span(F.lit(0), F.length(tail)))
    digits = F.length(_digits(value))
    return F.when(value.rlike("[A-Za-z]"), F.array(whole)).when(digits <= MOST_DIGITS, F.array_distinct(parts)).otherwise(F.array().cast(_MATCHES))


def _clear_of(spans: str, others: str) -> Column:
    """The ``spans`` that overlap none of the ``others``.

    All are put in order of their starts. A span is clear if no other one before it reaches
    into it, and the next one begins after its end.
    """
    none = F.lit(None).cast(_SPAN)
    both = F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span"))),
        F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), none.alias("span"))),
    )

    def clear(ordered: Column) -> Column:
        reach = _running(F.transform(ordered, lambda s: F.when(s["span"].isNull(), s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(ordered), lambda s: F.when(s["span"].isNull(), s["start"]).otherwise(2**31 - 1))
        following = F.reverse(_running(starts, F.least))
        rows = F.arrays_zip(ordered.alias("s"), reach.alias("reach"), following.alias("next"))
        kept = F.filter(rows, lambda r: r["s"]["span"].isNotNull() & (r["reach"] <= r["s"]["start"]) & (r["next"] >= r["s"]["end"]))
        return F.transform(kept, lambda r: r["s"]["span"])

    return _with(F.array_sort(both), clear)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``found``: spans (start, rank, end, kind) in order.

    ``docs`` needs ``text``; all other columns stay, except that one named ``found`` is
    replaced. Offsets are code points, ends exclusive. Null and empty texts have no spans.
    Checked matches may overlap each other; selected proposals overlap none of them.
    """
    probability, threshold = fit_selector(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    kind_of = "array<struct<start:int,rank:int,end:int,kind:string>>"

    def ranked(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)), s["end"], F.lit(kind))).cast(kind_of)

    def judged(s: Column) -> Column:
        return F.struct(s["start"], s["end"], s["value"], F.array(*_features(s["value"], s["before"])).alias("f"))

    def chance(s: Column) -> Column:
        return probability(lambda i: s["f"][i])

    has_digit = text.rlike("[0-9]")
    checked = F.concat(*[F.coalesce(ranked(_checked(text, k), k), F.array().cast(kind_of)) for k in KINDS[:4]])
    proposed = F.when(has_digit, F.transform(F.flatten(F.transform(_matches(text, PROPOSED), _readings)), judged))
    docs = docs.withColumn("__checked", F.when(has_digit | F.contains(text, F.lit("@")), checked).otherwise(F.array().cast(kind_of)))
    docs = docs.withColumn("__proposed", proposed)
    docs = docs.withColumn("__proposed", F.when(F.size("__checked") > 0, _clear_of("__proposed", "__checked")).otherwise(F.col("__proposed")))

    def chosen(spans: Column) -> Column:
        """Likely spans that are likelier than those they overlap, which are readings of the same match and stand beside them."""
        likely = F.filter(F.transform(spans, lambda s: F.struct(s.alias("s"), chance(s).alias("p"))), lambda r: r["p"] >= threshold)

        def best(rows: Column) -> Column:
            def beaten(r: Column, i: Column) -> Column:
                near = F.slice(rows, F.greatest(i - 1, F.lit(1)), 5)
                better = lambda o: (o["p"] > r["p"]) | ((o["p"] == r["p"]) & (F.length(o["s"]["value"]) > F.length(r["s"]["value"])))
                return F.exists(near, lambda o: (o["s"]["start"] < r["s"]["end"]) & (r["s"]["start"] < o["s"]["end"]) & better(o))

            return F.transform(F.filter(rows, lambda r, i: ~beaten(r, i)), lambda r: r["s"])

        return _with(likely, best)

    def named(s: Column) -> Column:
        secret = s["value"].rlike("[A-Za-z]")
        return F.struct(s["start"], F.when(secret, 5).otherwise(4), s["end"], F.when(secret, "secret").otherwise("number"))

    more = F.coalesce(F.transform(chosen(F.col("__proposed")), named).cast(kind_of), F.array().cast(kind_of))
    return docs.withColumn("found", F.array_sort(F.concat("__checked", more))).drop("__checked", "__proposed")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the checked kinds, a digest of their spans, and all spans."""
    checked = F.filter("found", lambda s: s["rank"] < 4)
    return with_personal_data(docs.select("doc_id", "text")).select(
        "doc_id",
        *[_number_of(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(_listed(checked), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data_report(read_text_table(spark, root, "documents"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``[EMAIL]``; columns unchanged.

    Overlapping spans give one mark, named for the first. ``n_chars`` follows the new text.
    """
    def between(parts: Column, start: Column, end: Column) -> Column:
        """Text from start to end, cut from the few parts that hold it."""
        first = F.floor(start / PART).cast("int")
        held = F.array_join(F.slice(parts, first + 1, F.ceil(end / PART).cast("int") - first), "")
        return F.when(end > start, F.substring(held, start - first * PART + 1, end - start)).otherwise("")

    def marks(row: Column) -> Column:
        parts, spans, reach = row["parts"], row["spans"], row["reach"]
        rows = F.arrays_zip(spans.alias("s"), F.slice(F.concat(F.array(F.lit(0)), reach), 1, F.size(spans)).alias("from"))
        mark = lambda r: F.concat(between(parts, r["from"], r["s"]["start"]), F.lit("["), F.upper(r["s"]["kind"]), F.lit("]"))
        pieces = F.transform(F.filter(rows, lambda r: r["s"]["start"] >= r["from"]), mark)
        return F.concat(F.array_join(pieces, ""), between(parts, F.element_at(reach, -1), row["length"]))

    columns = docs.columns
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    reach = _running(F.transform("found", lambda s: s["end"]), F.greatest)
    clean = _with(F.struct(parts.alias("parts"), F.col("found").alias("spans"), reach.alias("reach"), F.length("text").alias("length")), marks)
    marked = with_personal_data(docs.withColumn("__row", F.struct(*columns)))
    marked = marked.withColumn("__clean", F.when(F.size("found") > 0, clean).otherwise(F.col("text")))
    changed = {"text": F.col("__clean")}
    if "n_chars" in columns:
        length = F.length("__clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("found") > 0, length).otherwise(F.col("__row.n_chars"))
    return marked.select(*[changed.get(c, F.col(f"__row.`{c}`")).alias(c) for c in columns])
