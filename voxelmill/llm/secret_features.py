"""Regular expressions that find candidate secrets, and SQL that extracts their features for the forest classifier."""

from voxelmill.functions.columns import literal

# Key prefixes used by some well-known issuers.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split()
)

# Keywords that indicate a credential, a harmless identifier and an example value, respectively.
SECRET_WORDS = """
    apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd secret token
""".split()
IDENTIFIER_WORDS = """
    build checksum commit digest etag fingerprint guid hash id integrity order request revision serial sha trace uuid
    version
""".split()
EXAMPLE_WORDS = "dummy example fake mock placeholder sample".split()

# Path keywords associated with real credentials and with false positives, respectively.
CONFIG_PATH_WORDS = "conf config credentials deploy env prod secrets settings".split()
HARMLESS_PATH_WORDS = (
    "doc docs example examples fixtures lock readme test tests vendor".split()
)

# Common words in prose and code. Random keys rarely contain them, while identifiers and placeholders consist of them.
_COMMON_WORDS = """
    access account admin api application array base buffer cache change client code config connection content context
    create data default delete enter env error event factory field file format from get goes handler header here host
    http image index input insert item list load local main manager message model module name none null number object
    option output page parse path private process project provider public read redacted release replace required
    response result server service session set settings source start state store stream string system table test text
    the this time type update user value with write your
""".split()
DICTIONARY = SECRET_WORDS + IDENTIFIER_WORDS + EXAMPLE_WORDS + _COMMON_WORDS

_PEM_MARKER = r"[A-Z0-9 ]*?PRIVATE KEY(?: BLOCK)?-----"
_PEM_BLOCK = (
    rf"-----BEGIN {_PEM_MARKER}"
    # everything up to the END marker or, if the block is truncated, anything that looks like its headers and body
    rf"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_PEM_MARKER}"
    r"|(?:[A-Z][a-zA-Z]*+(?:-[a-zA-Z]++)?: [^\r\n\\]*+|[A-Za-z0-9+/=]++|\s++|\\++[nr])*+)"
)

_KEY_CHAR = r"[\w+/-]"
_VALUE_CHAR = r"""(?:(?!-----BEGIN )[^\s"',;&])"""
# A delimiter counts as part of the value unless it is trailing or precedes the next key=value pair.
_VALUE = rf"""{_VALUE_CHAR}(?:{_VALUE_CHAR}|[,;&](?![\s"']|\z|[\w.-]++=))*+"""
_SECRET_ASSIGNMENT = rf"""(?i:{"|".join(SECRET_WORDS)})["']? ?[=:] ?"""
_ANY_LENGTH_PATTERNS = (
    # the password in a URL
    r"(?<=:)[^\s:/@]++(?=@)",
    # any value assigned to a secret keyword, quoted or unquoted
    rf'(?<=")(?<={_SECRET_ASSIGNMENT}")(?:(?!-----BEGIN )[^"\r\n])++(?=")',
    rf"(?<=')(?<={_SECRET_ASSIGNMENT}')(?:(?!-----BEGIN )[^'\r\n])++(?=')",
    rf"(?<={_SECRET_ASSIGNMENT})(?![\w.+-]++://){_VALUE}",
)
_LONG_PATTERNS = (
    # a JSON web token
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    # a quoted value
    r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
    # an unquoted value with a digit or uppercase letter after its first character
    rf"""(?<=[=:] |=)(?![\w.+-]++://)(?={_VALUE_CHAR}{{8}})(?=.[^\s"',;&=0-9A-Z]*+[0-9A-Z]){_VALUE}""",
    # a long run of key characters with a digit or uppercase letter after its first character
    rf"(?={_KEY_CHAR}{{16}})(?=.[a-z_+/-]*+[0-9A-Z])(?:(?!-----BEGIN ){_KEY_CHAR})++={{0,2}}",
)

# Except for private keys, candidates start at a word boundary. No quantifier backtracks or scans past the next
# possible candidate start, so matching takes linear time without any length limits.
CANDIDATE_PATTERN = (
    rf"{_PEM_BLOCK}|(?<!{_KEY_CHAR})"
    rf"""(?:(?<=[=:] ?["']?)(?:{"|".join(_ANY_LENGTH_PATTERNS)})|(?=\S{{8}})(?:{"|".join(_LONG_PATTERNS)}))"""
)

CONTEXT_CHARS = 60


def features(value: str, before: str, after: str, path: str) -> str:
    """Build the SQL for a candidate's feature array from SQL expressions for its value, context and path."""

    def match_ratio(pattern: str) -> str:
        return (
            f"regexp_count({value}, {literal(pattern)}) / greatest(length({value}), 1)"
        )

    def matches(text: str, pattern: str) -> str:
        return f"int(regexp_like({text}, {literal(pattern)}))"

    def in_preceding_words(n_words: int, pattern: str) -> str:
        return matches(
            before, rf"{pattern}(?:\P{{L}}++\p{{L}}++){{0,{n_words - 1}}}\P{{L}}*+\z"
        )

    # Exclude hostnames such as example.com, which do not imply that an adjacent credential is fake.
    example_pattern = rf"{_build_word_pattern(EXAMPLE_WORDS)}(?!\.\p{{L}})"
    words_longest_first = sorted(
        (word for word in DICTIONARY if len(word) > 2), key=len, reverse=True
    )
    non_dictionary_text = f"regexp_replace({value}, {literal('(?i)' + '|'.join(words_longest_first))}, '')"
    feature_exprs = [
        f"length({value})",
        # character class transitions (lowercase, uppercase, digit, symbol), repeated characters and consonant runs
        match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz]{2})"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
        # dictionary coverage
        f"1 - length({non_dictionary_text}) / greatest(length({value}), 1)",
        matches(value, rf"\A(?:-----BEGIN|eyJ|{'|'.join(ISSUER_PREFIXES)})"),
        matches(path, _build_word_pattern(CONFIG_PATH_WORDS)),
        matches(path, _build_word_pattern(HARMLESS_PATH_WORDS)),
        # surrounding keywords and punctuation
        in_preceding_words(1, _build_word_pattern(SECRET_WORDS)),
        in_preceding_words(4, _build_word_pattern(SECRET_WORDS)),
        in_preceding_words(1, _build_word_pattern(IDENTIFIER_WORDS)),
        in_preceding_words(4, example_pattern),
        matches(after, rf"\A\P{{L}}*+(?:\p{{L}}++\P{{L}}++){{0,2}}{example_pattern}"),
        matches(before, r"""[=:]\s*+["']?\z"""),
        matches(
            before, rf"(?:://[^\s:/]*+|\A/{{0,2}}[^\s:/]{{{CONTEXT_CHARS - 3},}}+):\z"
        ),
    ]
    return f"CAST(array({', '.join(feature_exprs)}) AS array<double>)"


def _build_word_pattern(words: list[str]) -> str:
    """Build a case-insensitive regex for any of ``words``, standalone or as a camelCase suffix (``accessToken``)."""
    return (
        rf"(?:(?<!\p{{L}})|(?<=\p{{Ll}})(?=\p{{Lu}}))(?i:{'|'.join(words)})(?!\p{{L}})"
    )
