"""SQL expressions for text cleaning, blank checks and word matching."""

from jobtide.functions.expressions import literal

_SPACE = r"\p{IsWhite_Space}"
_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"

# Characters that count as part of a technical term, so that "C" does not match "C++" or "C#".
TERM_CHARACTERS = _LETTER_OR_DIGIT + "+#"

# Patterns that detect contact data in free text; valid in both Java and Python regex syntax.
EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]"
PHONE_PATTERN = r"\+[0-9](?: ?[0-9]){7}"

# Patterns for full email addresses and phone numbers, keyed by placeholder. They never backtrack.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_REDACTION_PATTERNS = {
    "[email]": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "[phone]": r"\+[0-9](?: ?[0-9]){7,}+",
}


def is_blank(text: str) -> str:
    """Check for null, empty or space-only text. Used to validate ids; a tab is not blank."""
    return f"coalesce(trim({text}) = '', true)"


def has_content(text: str) -> str:
    """Check for any character other than Unicode whitespace and the ASCII separator controls."""
    return rf"coalesce({text} RLIKE r'[^{_SPACE}\x1c-\x1f]', false)"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z', '')"


def clean(text: str) -> str:
    """Collapse runs of Unicode whitespace to one space, trim, and convert empty text to null."""
    # The pattern skips single plain spaces, which do not need replacing.
    collapsed = rf"regexp_replace({text}, r'{_SPACE}(?:{_SPACE}+|(?<! ))', ' ')"
    return f"nullif(trim({collapsed}), '')"


def fold_case(text: str) -> str:
    """Lowercase text character by character, preserving offsets."""
    # Plain lower() expands the dotted capital I and uses final sigma at the end of a word.
    return f"replace(lower(replace({text}, 'İ', 'i')), 'ς', 'σ')"


def contains_word(text: str, word: str) -> str:
    """Check whether the literal ``word`` occurs with no letter or digit on either side."""
    quoted = r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"
    # A lookbehind would see only half of the surrogate pair for a letter outside the BMP.
    pattern = rf"(?:\A|[^{_LETTER_OR_DIGIT}\p{{Cs}}]){quoted}(?![{_LETTER_OR_DIGIT}])"
    return f"(contains({text}, {literal(word)}) AND {text} RLIKE {literal(pattern)})"


def mark_term_boundaries(text: str) -> str:
    """Insert a tab at both ends of cleaned text and around each separator character.

    A marked term is a substring of a marked text exactly where it occurs as a whole term, so
    boundary-aware matching does not need a regular expression per term.
    """
    return rf"concat('\t', {mark_separators(text)}, '\t')"


def mark_separators(text: str) -> str:
    """Like :func:`mark_term_boundaries`, but omit the outer tabs to allow matches inside a word."""
    return rf"regexp_replace({text}, r'[^{TERM_CHARACTERS}]', '\t$0\t')"


def unmark_term_boundaries(marked_text: str) -> str:
    """Remove the tabs added by :func:`mark_term_boundaries`."""
    return rf"replace({marked_text}, '\t', '')"


def distinct_tokens(marked_text: str) -> str:
    """Return the distinct words and separators in boundary-marked text."""
    return rf"array_distinct(split({marked_text}, '\t'))"


def longest_token(marked_term: str) -> str:
    """Return the longest token of a boundary-marked term, which is likely the most selective."""
    return f"array_max(transform({distinct_tokens(marked_term)}, piece -> (length(piece), piece))).piece"


def words(text: str) -> str:
    """Strip markup and tokenize into lowercase words, in order. Null gives an empty array."""
    plain_text = rf"regexp_replace(coalesce({text}, ''), r'</?[A-Za-z][^<>]*>', ' ')"
    return rf"array_remove(split(lower({plain_text}), r'[^{TERM_CHARACTERS}]+'), '')"


def split_sentences(text: str) -> str:
    """Split cleaned text at markup and after terminal punctuation. Null gives an empty array."""
    boundary_pattern = r" ?</?[A-Za-z][^<>]*> ?|(?<=[.!?]) "
    return f"array_remove(split(coalesce({text}, ''), r'{boundary_pattern}'), '')"


def has_contact_data(text: str) -> str:
    """Check whether the text contains a match for the email or phone number pattern."""
    return f"({text} RLIKE r'{EMAIL_PATTERN}|{PHONE_PATTERN}')"


def redact_contacts(text: str) -> tuple[str, str]:
    """Redact email addresses, then phone numbers. Return the redacted text and the match count."""
    counts = []
    for placeholder, pattern in _REDACTION_PATTERNS.items():
        counts.append(f"regexp_count(coalesce({text}, ''), r'{pattern}')")
        text = f"regexp_replace({text}, r'{pattern}', '{placeholder}')"
    return text, f"({' + '.join(counts)})"
