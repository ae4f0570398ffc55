"""Detect literals assigned to sensitive identifiers in source code and configuration."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from covercast.llm.literal_values import Value

# Identifier words that indicate a credential, mapped to confidence scores.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "pwd": 0.9,
    "authorization": 0.7,
    "pass": 0.7,
    "auth": 0.6,
    "key": 0.6,
    "salt": 0.6,
}
# Identifier suffixes that indicate metadata about a credential rather than its value.
DESCRIPTIVE_WORDS = frozenset(
    "count dir env field file header hint id label length message name path policy prompt size"
    " timeout type uri url user username".split()
)

_NAME_PATTERN = r"[A-Za-z_][\w.-]*"
# Calls that take a config key followed by its value or a default.
_SETTER_PATTERN = (
    r"(?:define|put|set|setdefault|(?:get|put|set)env|environ\.get|[gs]etProperty)"
)
_ASSIGN_OP_PATTERN = r"""["']?[ \t]*[=:][ \t]*"""
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      (?: \#define | \bENV ) [ \t]+ ({_NAME_PATTERN}) [ \t]+ (?![ \t=])    # C macro, Dockerfile
    | < ({_NAME_PATTERN}) >                                                # XML element
    | \b{_SETTER_PATTERN} \( [ \t]* ["'] ({_NAME_PATTERN}) ["'] [ \t]* , \s*       # define("name", ...
    | \b(?:key|name) {_ASSIGN_OP_PATTERN} ["']? ({_NAME_PATTERN}) ["']? ,? \s* ["']? value {_ASSIGN_OP_PATTERN}
    | (?<![\w.-]) [\d.-]* ({_NAME_PATTERN})                                # name, --name
      (?: \[\d*\] | ["']? \]? )                                    # name[], "name" or ["name"]
      (?: [ \t]* (?: :[ \t]* )? &?\b(?:str|[Ss]tring|bytes|Final) (?=[ \t]*=) )?
      [ \t]* (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    (?: (?P<wrap>["']?) \$\{? (?P<variable>[A-Za-z_][\w.]*) \}? (?P=wrap)
      | [bfru]? (?P<fence>"{3}|'{3}) (?P<block>[\s\S]*?) (?P=fence)
      | [bfru]? (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*) (?P=quote)
      | (?P<bare>[^\s"'`,;:&=<>(){}\[\]]+=*) (?P<call>[(\[])?
    ) (?P<joined>[ \t]*\+\s*)?
    """,
    re.VERBOSE | re.ASCII,
)
_IDENTIFIER_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNMENT_MARKERS = ("=", ":", "(", "</", "#define", "ENV")
_PARENTHESIS = re.compile(r"""\(\s*(?=[bfru]?["'])""")
_NEXT_STRING = re.compile(r"""\s*(?=[bfru]?["'])""")
# A YAML block scalar: the indented lines following "|" or ">".
_BLOCK_START = re.compile(r"[|>][-+]?[ \t]*\r?\n([ \t]+)(?=\S)")
_BLOCK_LINES = re.compile(r"([ \t]+)([^\r\n]*(?:\r?\n\1[^\r\n]*)*)")
_INDENT = re.compile(r"[ \t]*")


class Literal(NamedTuple):
    """A literal's span in the source text, and whether it is delimited as a string."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment target and its value terms: literals or indices of earlier assignments."""

    name: str
    terms: list[Literal | int]


def lex_assignments(text: str) -> list[Assignment]:
    """Extract assignments in source order, with no length limit on names or values.

    Supports ``=``, ``:``, ``:=``, ``=>``, ``#define``, ``ENV``, XML elements, setter calls, and
    ``name`` or ``key`` entries paired with a ``value``. A value is a YAML block scalar, or literals
    and identifiers concatenated with ``+`` or implicitly inside parentheses. An identifier
    resolves to its most recent assignment.
    """
    assignments, index_by_name = [], {}
    for target in (
        _ASSIGNMENT_TARGET.finditer(text)
        if any(marker in text for marker in _ASSIGNMENT_MARKERS)
        else ()
    ):
        terms = _parse_yaml_block(text, target.end())
        for term in () if terms else _iter_terms(text, target.end()):
            source_index = index_by_name.get(term["variable"] or term["bare"])
            if source_index is not None:
                terms.append(source_index)
            elif kind := next(filter(term.group, ("quoted", "block", "bare")), None):
                terms.append(Literal(*term.span(kind), quoted=kind != "bare"))
        index_by_name[target[target.lastindex]] = len(assignments)
        assignments.append(Assignment(target[target.lastindex], terms))
    return assignments


def find_sensitive_literals(
    text: str, threshold: float
) -> list[tuple[str, int, int, float]]:
    """Return ``(kind, start, end, score)`` for each literal scoring at least ``threshold``.

    The kind is ``literal`` if its own assignment meets the threshold, and ``propagated`` if it
    only reaches a sensitive identifier through other variables.
    """
    assignments = lex_assignments(text)
    direct_scores = _score_direct_assignments(text, assignments)
    propagated_scores = [0.0] * len(assignments)
    spans = []
    for index in reversed(range(len(assignments))):
        score = max(direct_scores[index], propagated_scores[index])
        kind = "literal" if direct_scores[index] >= threshold else "propagated"
        for term in assignments[index].terms:
            if isinstance(term, int):
                propagated_scores[term] = max(propagated_scores[term], score)
            elif score >= threshold:
                spans.append((kind, term.start, term.end, score))
    return spans


def score_name_sensitivity(name: str) -> float:
    """Return the confidence (0 to 1) that a name in any common case style holds a credential."""
    words = [word.lower() for word in _IDENTIFIER_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS or "public" in words:
        return 0.0
    compounds = map("".join, zip(words, words[1:]))
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *compounds))


def _parse_yaml_block(text: str, position: int) -> list[Literal | int]:
    """Parse a YAML block scalar at ``position`` if it is indented more than the current line."""
    if header := _BLOCK_START.match(text, position):
        parent_indent = _INDENT.match(text, text.rfind("\n", 0, position) + 1)[0]
        if len(header[1]) > len(parent_indent):
            return [
                Literal(*_BLOCK_LINES.match(text, header.start(1)).span(2), quoted=True)
            ]
    return []


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    if open_paren := _PARENTHESIS.match(text, position):
        position = open_paren.end()
    while (term := _TERM.match(text, position)) and not term["call"]:
        yield term
        continuation = (
            term
            if term["joined"]
            else open_paren and _NEXT_STRING.match(text, term.end())
        )
        if not continuation:
            return
        position = continuation.end()


def _score_direct_assignments(text: str, assignments: list[Assignment]) -> list[float]:
    """Score each assignment as a potential secret from its target and constant-folded value."""
    sensitivities = [score_name_sensitivity(name) for name, _ in assignments]
    if not any(sensitivities):
        return sensitivities
    values = []

    def resolve_term(term: Literal | int) -> Value:
        if isinstance(term, int):
            return values[term]
        return Value.of(text[term.start : term.end], term.quoted)

    for _, terms in assignments:
        values.append(sum(map(resolve_term, terms), Value()))
    return [
        sensitivity and sensitivity * value.plausibility(may_be_words=sensitivity == 1)
        for sensitivity, value in zip(sensitivities, values)
    ]
