"""Java regular expressions, given names and alphabets for detecting and replacing PII."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Isabel Jane Jennifer "
        "Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia Sabine "
        "Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier "
        "John José Joseph Juan Klaus Manuel Matthew Michael Paul Peter Pierre Richard Robert "
        "Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Αναστασία Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a family name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Maps masculine family name suffixes to their feminine forms.
GENDERED_ENDINGS = {
    "ski": "ska",
    "ев": "ева",
    "ин": "ина",
    "ов": "ова",
    "ский": "ская",
    "άκης": "άκη",
    "ίδης": "ίδου",
    "όπουλος": "οπούλου",
}

# Digits, and the vowels and consonants of each script. Surrogates draw each replacement character
# from the first alphabet that contains the original.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "çñ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίϊόύϋώ",
    "βγδζθκλμνξπρστφχψ",
    "νς",
)
HEXADECIMAL_LETTERS = "abcdef"

# Maps the access key prefixes of well-known services to the pattern for the rest of the key.
ACCESS_KEY_PATTERNS = {
    "AIza": r"[\w-]{35}",
    "AKIA": r"[A-Z0-9]{16}",
    "ASIA": r"[A-Z0-9]{16}",
    "gho_": r"\p{Alnum}{36}",
    "ghp_": r"\p{Alnum}{36}",
    "github_pat_": r"\w{82}",
    "glpat-": r"[\w-]{20}",
    "sk_live_": r"\p{Alnum}{24,99}",
    "xoxb-": r"[\p{Alnum}-]{20,99}",
    "xoxp-": r"[\p{Alnum}-]{20,99}",
}

# Country codes grouped by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+"
COUNTRY_CODE = r"\+(?:\d{1,3}(?=[ .(-])|\d)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_IPV6_RANGE = r"(?i:[23]\p{XDigit}{3}|fd\p{XDigit}{2}|fe80)"
_IBANS = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_SECRET_CHAR = r"[A-Za-z0-9_+/-]"
_PASSWORD_CHAR = r"[^\s\"',;]"
_ASSIGNMENT = r"[:=] ?[\"']?"

# Patterns by PII kind, in match order. Quantifiers are bounded wherever they could be retried from
# many positions, so matching time is linear in the text length.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "access_key": "|".join(
        prefix + rest for prefix, rest in ACCESS_KEY_PATTERNS.items()
    ),
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBANS})",
    "ipv6_address": rf"{_IPV6_RANGE}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "mac_address": r"(?![\d-]{17})\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}"
    ),
}

# Prefixes that identify the type of a value rather than its owner. Surrogates preserve them.
PUBLIC_PREFIXES = {
    "access_key": "|".join(ACCESS_KEY_PATTERNS),
    "iban": "[A-Z]{2}",
    "ipv6_address": f"{_IPV6_RANGE}:",
}

# Matches a value that contains a digit and is assigned to a password (6+ characters) or to a key,
# secret or token (16+ characters).
ASSIGNED_SECRET = (
    rf"(?<={_ASSIGNMENT})(?:"
    rf"(?<=(?i:password|passwd|pwd)[\"']? ?{_ASSIGNMENT})"
    rf"(?={_PASSWORD_CHAR}{{0,63}}\d){_PASSWORD_CHAR}{{6,}}(?<![.)])"
    rf"|(?<=(?i:key|secret|token)[\"']? ?{_ASSIGNMENT})"
    rf"(?={_SECRET_CHAR}{{0,63}}\d){_SECRET_CHAR}{{16,}}+)"
)
