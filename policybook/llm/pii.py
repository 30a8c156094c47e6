"""Replace PII with realistic surrogates, using only built-in Spark functions.

Mentions are detected by regex and normalised to *entities*, so that ``(212) 555-0100`` and
``+1 212.555.0100`` are one phone number and both gendered forms of a family name are one name. Each
entity gets a keyed, format-preserving surrogate, which is checked for collisions across the whole
corpus. Each mention is then replaced with that surrogate, formatted to match the mention.
"""

import hashlib
import hmac
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    conv,
    element_at,
    least,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    nullif,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from policybook.functions.logic import any_of, first_matching_condition_name
from policybook.llm.documents import row_text, text_column, select_texts, replace_text
from policybook.llm.pii_patterns import (
    ACCESS_KEY_PATTERNS,
    ALPHABETS,
    ASSIGNED_SECRET,
    CAPITALISED_WORD,
    COUNTRY_CODE,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    HEXADECIMAL_LETTERS,
    PUBLIC_PREFIXES,
    PII_PATTERNS,
    TITLES,
    WORD_END,
    WORD_START,
)
from policybook.llm.tasks import materialize_to_scratch
from policybook.operators.frames import with_pushdown_barrier, union_all
from policybook.operators.joins import skew_safe_join

# After this many collisions, treat an entity's format as exhausted and generate longer surrogates.
FORMAT_PRESERVING_ATTEMPTS = 4
MAX_ATTEMPTS = 64

_ENTITY_KEY = ["kind", "value"]
_NUMERIC_KINDS = ("card", "national_id", "phone")
_HEX_KINDS = ("ipv6_address", "mac_address")
_MASCULINE_ENDINGS = {
    feminine: masculine for masculine, feminine in GENDERED_ENDINGS.items()
}
_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return ``doc_id``, masked ``text``, ``n_replaced`` and the replaced ``kinds`` for each row.

    Detects email, IP and MAC addresses, card, bank account, phone and national id numbers, access
    keys, assigned passwords and secrets, and names that start with a title or a known given name.
    If a text contains such a name, standalone occurrences of its parts are also replaced.

    Entities map one-to-one to surrogates across the corpus. A given name is replaced with another
    of the same script and gender. No other surrogate equals a real value in the corpus. Separators,
    letter case, country codes, top-level domains, key prefixes, gendered endings and checksum
    validity are preserved.

    The same ``key`` produces the same surrogates across corpora, barring collisions. If omitted,
    the key is derived from all detected entities, so the result is reproducible, but only with
    access to the original corpus. An explicit key is visible in the query plan.

    Null and empty texts are unchanged, and texts of any length are scanned in full. Ids are not
    used, so null ids and duplicate rows are masked as usual. Other columns are ignored.
    """
    kinds = coalesce("replacements.kind", array())
    return _replace_mentions(select_texts(docs), key).select(
        "row.doc_id",
        "text",
        size(kinds).cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def mask_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Mask the text as in ``pseudonymise``, preserving all rows and columns."""
    return replace_text(_replace_mentions(docs, key), col("text"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)`` in a materialized table.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it is a real
    value, is already assigned, or was also generated for a value that sorts earlier. Only rejected
    entities are retried, so the pending set shrinks.
    """
    is_given_name = col("kind") == "given_name"
    name_surrogate = element_at(_build_given_name_map(key), col("value"))
    assigned = [entities.filter(is_given_name).withColumn("surrogate", name_surrogate)]
    pending = entities.filter(~is_given_name)
    reserved = entities.toDF("kind", "surrogate")
    for attempt in range(MAX_ATTEMPTS):
        # Reserved rows have a null value, so they rank ahead of every candidate.
        collision_window = Window.partitionBy("kind", "surrogate").orderBy(
            asc_nulls_first("value")
        )
        candidates = materialize_to_scratch(
            _generate_candidate_surrogates(pending, key, attempt)
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("accepted", row_number().over(collision_window) == 1)
            .dropna(subset="value")
        )
        assigned.append(candidates.filter("accepted").drop("accepted"))
        pending = candidates.filter(~col("accepted")).select(*_ENTITY_KEY)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        if pending.isEmpty():
            return union_all(assigned)
    raise ValueError(
        f"too few unused values of the kind {pending.first().kind!r} are left"
    )


def _replace_mentions(docs: DataFrame, key: str | None) -> DataFrame:
    """Return each input ``row`` with its masked ``text`` and the ``replacements`` applied."""
    # Most documents contain no PII, so pass them through without a shuffle.
    has_pii = _has_mention(text_column())
    pii_docs = materialize_to_scratch(
        docs.filter(has_pii).select(struct("*").alias("row"))
    )
    mentions = materialize_to_scratch(
        _extract_mentions(pii_docs.select(row_text().alias("text")))
    )
    entities = materialize_to_scratch(mentions.select(*_ENTITY_KEY).distinct())
    surrogates = assign_surrogates(
        entities, _derive_corpus_key(entities) if key is None else key
    )
    replacement = struct("position", "kind", _format_surrogate().alias("text"))
    replacements = materialize_to_scratch(
        skew_safe_join(mentions, surrogates, _ENTITY_KEY, "inner")
        .groupBy("digest")
        .agg(
            sort_array(collect_set(replacement)).alias("replacements"),
            F.max("names").alias("names"),
        )
    )

    # Both join sides are plain scans, so AQE can split partitions skewed by a frequent text.
    rows = pii_docs.withColumn("digest", _digest(row_text()))
    gaps = split(row_text(), _mention_pattern(col("names")), -1)
    parts = zip_with(
        gaps, "replacements.text", lambda gap, new: concat_ws("", gap, new)
    )
    masked = when(col("replacements").isNull(), row_text()).otherwise(
        array_join(parts, "")
    )
    clean_docs = docs.filter(~has_pii).select(struct("*").alias("row"), text_column())
    masked_docs = with_pushdown_barrier(
        rows.join(replacements, "digest", "left"), {"text": masked}
    )
    return union_all([masked_docs, clean_docs])


def _has_mention(text: Column) -> Column:
    # Cheap prefilter: every mention other than a name contains one of these markers.
    has_marker = any_of(
        [text.rlike("[0-9@:-]"), *map(text.contains, ACCESS_KEY_PATTERNS)]
    )
    matches_pattern = has_marker & regexp_like(text, _mention_pattern(lit("")))
    return text.isNotNull() & (matches_pattern | text.rlike(_name_pattern()))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per ``mention`` with its text's ``digest``, its ``position`` and entity."""
    texts = with_pushdown_barrier(texts, {"names": _extract_name_parts(col("text"))})
    matches = regexp_extract_all("text", _mention_pattern(col("names")), 0)
    texts = with_pushdown_barrier(texts, {"found": matches}).filter(size("found") > 0)
    mentions = texts.select(
        _digest(col("text")).alias("digest"), "names", "found"
    ).select("digest", "names", posexplode("found").alias("position", "mention"))

    mention = col("mention")
    kind = first_matching_condition_name(
        {
            name: mention.rlike(f"^(?:{pattern})$")
            for name, pattern in PII_PATTERNS.items()
        }
        | {"secret": mention.rlike(r"\d"), "given_name": mention.isin(_ALL_GIVEN_NAMES)}
        | {"family_name": lit(True)}
    )
    value = (
        when(
            col("kind").isin(*_NUMERIC_KINDS),
            regexp_replace(mention, rf"^{COUNTRY_CODE}|\D", ""),
        )
        .when(col("kind").isin("email", "ipv6_address"), F.lower(mention))
        .when(col("kind") == "iban", replace(mention, lit(" ")))
        .when(col("kind") == "mac_address", translate(F.lower(mention), ":-", ""))
        .when(
            col("kind") == "family_name",
            _replace_suffix(F.lower(mention), _MASCULINE_ENDINGS),
        )
        .otherwise(mention)
    )
    names_if_first = when(col("position") == 0, col("names"))
    return mentions.withColumn("kind", kind).withColumns(
        {"value": value, "names": names_if_first}
    )


def _name_pattern() -> str:
    given = "|".join(_ALL_GIVEN_NAMES)
    titles = "|".join(TITLES.split())
    prefix = rf"(?:(?:{titles})\.? ){{1,3}}+|(?=(?:{given}) )"
    name = rf"(?:(?:{given}) ){{0,3}}(?:\p{{Lu}}\. )?{CAPITALISED_WORD}(?:-{CAPITALISED_WORD})?"
    return rf"(?=\p{{Lu}}\p{{Ll}}){WORD_START}(?:{prefix})({name})"


def _extract_name_parts(text: Column) -> Column:
    """Extract the distinct given and family names from the text's full names, joined by ``|``."""
    names = regexp_extract_all(text, lit(_name_pattern()), 1)
    parts = regexp_extract_all(array_join(names, " "), lit(CAPITALISED_WORD), 0)
    return array_join(array_distinct(parts), "|")


def _mention_pattern(names: Column) -> Column:
    numeric_kinds = ("ip_address", *_NUMERIC_KINDS)
    numeric_patterns = "|".join(
        pattern for kind, pattern in PII_PATTERNS.items() if kind in numeric_kinds
    )
    other_patterns = "|".join(
        pattern for kind, pattern in PII_PATTERNS.items() if kind not in numeric_kinds
    )
    base_pattern = rf"{WORD_START}(?:{ASSIGNED_SECRET}|{other_patterns}|(?=[\d+(])(?:{numeric_patterns})"
    alternatives = concat_ws("|", lit(base_pattern), nullif(names, lit("")))
    return concat(alternatives, lit(f"){WORD_END}"))


def _generate_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    kind = col("kind")
    value = col("value")
    seed = col("seed")
    pad_count = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    padding = when(kind.isin(*_NUMERIC_KINDS), "0" * pad_count).otherwise(
        "ba" * pad_count
    )
    is_hexadecimal = kind.isin(*_HEX_KINDS) | (kind == "secret") & value.rlike(
        r"^\p{XDigit}+$"
    )
    prefixes = (
        when(kind == name, regexp_extract(value, f"^(?:{pattern})", 0))
        for name, pattern in PUBLIC_PREFIXES.items()
    )
    prefix = col("prefix")
    local_part = when(kind == "email", substring_index(value, "@", 1))
    sensitive_part = concat(
        padding, coalesce(local_part, substr(value, length(prefix) + 1))
    )
    # Addresses that share a domain map to the same surrogate domain.
    domain = regexp_extract(value, r"@(.*)\.", 1)
    entities = with_pushdown_barrier(
        entities,
        {
            "seed": _hmac(key, concat_ws("\0", kind, value, lit(attempt))),
            "domain_seed": _hmac(key, domain),
            "prefix": coalesce(*prefixes, lit("")),
        },
    )
    entities = with_pushdown_barrier(
        entities,
        {"scrambled": _randomize_characters(sensitive_part, seed, is_hexadecimal)},
    )

    scrambled = col("scrambled")
    new_domain = _randomize_characters(domain, col("domain_seed"), lit(False))
    email = concat(
        scrambled, lit("@"), new_domain, regexp_extract(value, r"\.[^.]*$", 0)
    )
    suffix = regexp_extract(value, f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$", 0)
    family_name = concat(left(scrambled, length(scrambled) - length(suffix)), suffix)
    # Normalise to the masculine form, as for real values, so that collisions are detected.
    family_name = _replace_suffix(family_name, _MASCULINE_ENDINGS)
    surrogate = (
        when(kind == "email", email)
        .when(kind == "family_name", family_name)
        .when(kind == "card", _match_luhn_checksum(value, scrambled))
        .when(kind == "iban", _match_iban_checksum(value, concat(prefix, scrambled)))
        .when(
            kind == "ip_address",
            _generate_ip_address(value, seed, any_width=pad_count > 0),
        )
        .otherwise(concat(prefix, scrambled))
    )
    return entities.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _randomize_characters(
    value: Column, seed: Column, is_hexadecimal: Column
) -> Column:
    """Randomize each character within its alphabet and case. Unlisted letters become Latin."""

    def randomize_character(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        hexadecimal, *others = (
            when(contains(lit(letters), lower), letters)
            for letters in (HEXADECIMAL_LETTERS, *ALPHABETS)
        )
        latin = when(character.rlike(r"\p{L}"), string.ascii_lowercase)
        alphabet = coalesce(when(is_hexadecimal, hexadecimal), *others, latin, lower)
        new_char = substring(
            alphabet, _seeded_random_index(seed, position, length(alphabet)) + 1, 1
        )
        return when(character == lower, new_char).otherwise(upper(new_char))

    return array_join(transform(split(value, ""), randomize_character), "")


def _generate_ip_address(value: Column, seed: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _seeded_random_index(seed, position, lit(256))
        min_value = element_at(lit([1, 10, 100]), length(octet))
        return min_value + _seeded_random_index(
            seed, position, least(10 * min_value, lit(255)) - min_value
        )

    return concat_ws(
        ".", transform(split(value, r"\."), randomize_octet).cast("array<string>")
    )


def _match_luhn_checksum(card: Column, digits: Column) -> Column:
    """Set the last digit of ``digits`` so that its Luhn sum matches that of ``card`` modulo 10."""

    def luhn_sum(number: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(number), ""), luhn_term)
        return aggregate(terms, lit(0), lambda acc, x: acc + x)

    payload = left(digits, length(digits) - 1)
    check_digit = pmod(luhn_sum(card) - luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _match_iban_checksum(iban: Column, surrogate: Column) -> Column:
    """Set the check digits of ``surrogate`` so that its mod-97 remainder matches ``iban``."""

    def mod97(account: Column) -> Column:
        def update_remainder(acc: Column, character: Column) -> Column:
            return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

        rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")
        return aggregate(split(rotated, ""), lit(0), update_remainder)

    # Check digits range from 02 to 98.
    check_digits = (
        pmod(mod97(iban) - mod97(overlay(surrogate, lit("02"), 3)), lit(97)) + 2
    )
    return overlay(surrogate, lpad(check_digits.cast("string"), 2, "0"), 3)


def _format_surrogate() -> Column:
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def match_mention_case(text: Column) -> Column:
        def match_case(new: Column, old: Column) -> Column:
            return when(old != F.lower(old), upper(new)).otherwise(new)

        return array_join(zip_with(split(text, ""), split(mention, ""), match_case), "")

    country_code = regexp_extract(mention, f"^{COUNTRY_CODE}", 0)
    separators = split(
        regexp_replace(mention, f"^{COUNTRY_CODE}", ""), r"\p{Alnum}", -1
    )
    parts = zip_with(separators, split(surrogate, ""), lambda a, b: concat_ws("", a, b))
    formatted = concat(country_code, array_join(parts, ""))
    is_feminine = F.lower(mention) != col("value")
    feminine = _replace_suffix(surrogate, GENDERED_ENDINGS)
    family_name = when(is_feminine, feminine).otherwise(surrogate)
    return (
        when(kind.isin(*_NUMERIC_KINDS, "iban"), formatted)
        .when(kind == "mac_address", match_mention_case(formatted))
        .when(kind.isin("email", "ipv6_address"), match_mention_case(surrogate))
        .when(kind == "family_name", match_mention_case(family_name))
        .otherwise(surrogate)
    )


def _replace_suffix(name: Column, suffix_map: dict[str, str]) -> Column:
    for old, new in suffix_map.items():
        name = regexp_replace(name, f"(?<=..){old}$", new)
    return name


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, ordered by keyed hash."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        pairs += zip(ordered, [*ordered[1:], ordered[0]])
    return map_from_arrays(*(split(lit(" ".join(side)), " ") for side in zip(*pairs)))


def _derive_corpus_key(entities: DataFrame) -> str:
    hashes = [bit_xor(xxhash64(lit(salt), *_ENTITY_KEY)) for salt in range(4)]
    return ",".join(map(str, entities.agg(*hashes).first()))


def _hmac(key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104), keyed by the SHA-256 hash of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(b ^ pad for b in padded_key)), digest), 256)
        )
    return digest


def _seeded_random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
