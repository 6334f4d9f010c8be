"""Find credentials in texts.

Fixed patterns catch assignments, access keys and long hexadecimal runs. A
linear-chain conditional random field finds further ones: it tags tokens as
begin, inside or outside of a secret from their shape, the words around them
and what kind of file they stand in.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED, MIN_ACCESS = 6, 20
KINDS = (*PATTERNS, "model")
MASK = "[secret]"

QUOTES = frozenset("\"'`")
BREAKS = QUOTES | frozenset("()[]{}<>,;:=|")
# A run of other characters is one token. It takes the white space before it along, which shows where lines end.
TOKEN = re.compile(r"""\s*([^\s"'`()\[\]{}<>,;:=|]+=*|["'`()\[\]{}<>,;:=|])""")
# The field reads the text around words that announce a secret and around runs that look like one:
# eight characters or more with a letter and a digit, or twenty letters in a row.
CUE = re.compile(r"(?P<phrase>passphrase|mnemonic|(?:seed|recovery)_phrase)|(?P<strong>passw(?:or)?d|pwd|passcode|secret|credential)"
                 r"|(?P<weak>token|bearer|authorization|login|api.?key|(?<![a-z])(?:auth|keys?)(?![a-z])|(?-i:[a-z]Key))",
                 re.IGNORECASE)
CUE_WORD = re.compile(r"[A-Za-z_.-]+[0-9]?=?")
SHAPE = re.compile(r"(?<!\S)(?=\S*?[0-9])(?=\S*?[A-Za-z])\S{8,}|(?<![A-Za-z])[A-Za-z]{20,}")
# The password in an address such as scheme://user:password@host
LOGIN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
CONTEXT_CHARS = 60
SPACE = re.compile(r"\s")
OUTSIDE, BEGIN, INSIDE = range(3)
CODE_MARK = re.compile(r"[{};=]\s*\n|=>|\bdef |\bimport |\bexport ")
MAIL = re.compile(r"[\w.+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}\.?")
NAME = re.compile(r"[A-Za-z]+([_.-]+[A-Za-z]+)*[.]?")
KEY_START, KEY_END = "-----BEGIN", "-----END"


def _shape(token: str) -> list[str]:
    """The look of a token."""
    kinds = ["U" if c in string.ascii_uppercase else "l" if c in string.ascii_lowercase else
             "9" if c in string.digits else "-" if c in "+/_.-=" else "$" for c in token]
    spread = -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())
    changes = sum((a == "9") != (b == "9") for a, b in zip(kinds, kinds[1:]))
    cases = sum(a == "l" and b == "U" for a, b in zip(kinds, kinds[1:]))
    return [f"length {min(len(token) // 4, 10)}", "kinds " + "".join(sorted(set(kinds))), f"spread {int(spread * 2)}",
            f"changes {min(changes, 6)}", f"cases {min(cases, 4)}", f"marks {min(kinds.count('-'), 4)}",
            f"mail {MAIL.fullmatch(token) is not None}"]


def _features(tokens: list[str], in_code: bool) -> list[list[str]]:
    """What the field sees of each token: its shape, what announces it, its neighbours and its file."""
    bodies = [token.lstrip() for token in tokens]
    found: list[list[str]] = []
    # The kind of the last cue, how it leads on to a value, the open quote, and how many tokens the value has so far.
    # A private key counts as quoted by its first and last line.
    cue, lead, quote, place = "", "", "", 0
    for i, body in enumerate(bodies):
        spaced = len(tokens[i]) > len(body)
        lines = tokens[i].count("\n") if spaced else 0
        if quote == KEY_END and (body == KEY_END or not lines) or lines > (1 if quote else 0) and quote != KEY_END:
            cue = quote = ""
        if body.endswith("-----") and {KEY_START, "PRIVATE"} <= set(bodies[max(0, i - 5):i]):
            cue, lead, quote, place = "block", "quoted", KEY_END, 0
            found.append(["cue"])
            continue
        if body in BREAKS:
            found.append([f"break {bool(quote) and body != quote}", f"first {not place}"])
            if quote:
                if body == quote:
                    cue = quote = ""
            elif cue and not place and body in QUOTES:
                if (spaced or lead != "near") and tokens[i + 1:i + 2] == bodies[i + 1:i + 2]:
                    lead, quote = "quoted", body
            elif cue and not place and body in ":=>":
                lead = "set"
            else:
                cue = ""
            continue
        if i > 1 and bodies[i - 1] == ":" and re.fullmatch("//[^/]*", bodies[i - 2]) and "@" in body.partition("/")[0]:
            cue, lead, place = "address", "set", 0
        is_value = quote or cue and lead == "set" and not place and not body.endswith("=")
        announced = None if is_value or not CUE_WORD.fullmatch(body) else CUE.search(body)
        if announced:
            cue, lead, place = announced.lastgroup, "set" if body.endswith("=") else "near", 0
            found.append(["cue"])
            continue
        if cue and lead == "near" and not place and body in ("is", "was"):
            lead = "is"
            found.append(["plain"])
            continue
        is_word = len(body) < 20 and body.rstrip(".!?").isalpha()
        names = ["plain"]
        if cue or not is_word:
            look = "word" if is_word else "name" if NAME.fullmatch(body) else "mixed" if any(map(str.isalpha, body)) else "other"
            led = f"{lead} {min(place, 1)}" if cue else "free"
            names = [f"{led} {look}", f"{cue} {led} {look} {in_code}", f"in code {in_code}"]
        if not is_word:
            names += _shape(body)
            names += [f"before {bodies[i - k].lower() if i >= k else 'start'}" for k in (1, 2, 3, 4)]
            names.append(f"next {bodies[i + 1].lower() if i + 1 < len(bodies) else 'end'}")
        found.append(names)
        place += 1
        if not quote and (body.endswith(".") or cue == "address"):
            cue = ""
    return found


class SecretField:
    """Weights of the field; ``scores`` are log potentials of the three tags."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e6  # a secret starts with its begin
        self._settle()

    def _settle(self) -> None:
        """Keep the weights as plain numbers too, which are faster for one text at a time."""
        self.learned = {name: weight.tolist() for name, weight in self.weights.items()}
        self.into = self.steps.tolist()

    def scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        return np.array([sum((self.weights.get(name, none) for name in names), none) for names in features])

    def decode(self, tokens: list[str], in_code: bool) -> list[int]:
        """The most probable tags (Viterbi); the first of equals is the lower tag."""
        best, back = None, []
        for names in _features(tokens, in_code):
            score = [0.0, 0.0, 0.0]
            for name in names:
                if name in self.learned:
                    a, b, c = self.learned[name]
                    score = [score[0] + a, score[1] + b, score[2] + c]
            if best is None:
                best = [step + more for step, more in zip(self.into[OUTSIDE], score)]
                continue
            (x, y, z), came, reached = best, [], []
            for tag in (OUTSIDE, BEGIN, INSIDE):
                ways = (x + self.into[OUTSIDE][tag], y + self.into[BEGIN][tag], z + self.into[INSIDE][tag])
                most = max(ways)
                came.append(ways.index(most))
                reached.append(most + score[tag])
            back.append(came)
            best = reached
        tags = [best.index(max(best))]
        for came in reversed(back):
            tags.append(came[tags[-1]])
        return tags[::-1]

    def learn(self, examples: list[tuple[list[str], list[int], bool]], passes: int = 6, rate: float = 0.3,
              seed: int = 5) -> SecretField:
        """Raise the likelihood of the given tags by stochastic gradient steps."""
        order = random.Random(seed)
        prepared = [(_features(tokens, code), tags) for tokens, tags, code in examples]
        for turn in range(passes):
            order.shuffle(prepared)
            step = rate / (1 + turn)
            for features, tags in prepared:
                scores, n = self.scores(features), len(tags)
                forward, backward = np.zeros((n, 3)), np.zeros((n, 3))
                forward[0] = scores[0] + self.steps[OUTSIDE]
                for i in range(1, n):
                    forward[i] = scores[i] + np.logaddexp.reduce(forward[i - 1][:, None] + self.steps, axis=0)
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp.reduce(self.steps + scores[i + 1] + backward[i + 1], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                expected = np.exp(forward + backward - total)
                change = np.zeros((3, 3))
                for i in range(n):
                    gap = -expected[i]
                    gap[tags[i]] += 1
                    for name in features[i]:
                        self.weights[name] = self.weights.get(name, np.zeros(3)) + step * gap
                    if i:
                        change -= np.exp(forward[i - 1][:, None] + self.steps + scores[i] + backward[i] - total)
                        change[tags[i - 1], tags[i]] += 1
                self.steps += step * change
        self._settle()
        return self


def training_lines(n: int, seed: int) -> list[tuple[list[str], list[int], bool]]:
    """Tagged lines made up from random values: half with a secret, half with a harmless look-alike."""
    draw = random.Random(seed)
    pick = lambda letters, low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    words = "the report of last week was sent with a note for all who asked about this page and its author".split()
    lower, mixed = string.ascii_lowercase, string.ascii_letters + string.digits
    word = lambda: pick(lower, 3, 9)
    marked = lambda: f"{pick(mixed, 1, 8)}{draw.choice('$@!#%&*^?~')}{pick(mixed, 3, 12)}{draw.choice('$@!#%&*^?~')}{pick(mixed, 0, 9)}7k"
    # Long random keys show by their shape, given some hint; the short and wordy ones only right after a clear one
    keys = (lambda: pick(mixed, 20, 44), lambda: pick(mixed + "+/", 30, 60), lambda: "sk_" + pick(mixed, 20, 30), marked,
            lambda: f"{pick('0123456789abcdef', 32, 32)}.{pick(mixed, 12, 16)}", lambda: pick(string.ascii_letters, 24, 40))
    key_places = ("Authorization: Bearer {}", "private key: {}", "aws_secret_access_key = {}", "credential {}",
                  "auth_key = '{}'", "client_key: \"{}\"", "export KEY={}", "pwd: {}", "login with passphrase {}",
                  "x-auth: {}", "access key {}", "session_key => {}", "password is {}", "\"token\": \"{}\"",
                  "use {} to get in", "{}")
    short = (lambda: word() + pick(string.digits, 1, 4), lambda: word().title() + draw.choice("$@!#%&*") + pick(mixed, 2, 8),
             lambda: draw.choice("PSTM") + draw.choice("@$!") + word() + pick(string.digits, 1, 4),
             lambda: word() + pick(string.digits, 1, 4) + draw.choice("!?$#"), lambda: pick(lower, 5, 16),
             lambda: "-".join(word() for _ in range(draw.randint(3, 5))))
    short_places = ("pwd: {}", "password: {}", "password = \"{}\"", "passwd={}", "secret: '{}'", "passcode: {}",
                    "\"password\": \"{}\"", "db_pwd={}", "credentials: {}", "<password>{}</password>")
    phrase = lambda: " ".join(word() for _ in range(draw.choice((3, 4, 5, 6, 8, 12, 24))))
    phrase_places = ("passphrase: {}\n", "mnemonic = {}\n", "password: \"{}\"", "passphrase '{}'", "secret = '{}'", "passphrase: {}.")
    login_places = ("postgres://admin:{}@db.example.com/shop", "https://deploy:{}@example.org", "amqp://guest:{}@10.0.0.7:5672")
    block = lambda: "\n".join([*(pick(mixed + "+/", 64, 64) for _ in range(draw.randint(1, 3))), pick(mixed, 3, 40) + "=" * draw.randint(0, 2)])
    block_places = tuple(f"-----BEGIN {kind}PRIVATE KEY-----\n{{}}\n-----END {kind}PRIVATE KEY-----\n" for kind in ("", "RSA ", "EC "))
    harmless = (
        lambda: f"{draw.choice(words)}-{draw.randint(1, 99)}.{draw.choice(words)}.example.com",
        lambda: f"img_{draw.randint(2000, 2030)}{draw.randint(1000, 9999)}.jpeg",
        lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 20)}.0-beta.2", lambda: f"2024-05-{draw.randint(10, 31)}T10:22:31Z",
        lambda: f"{draw.choice(words)}{draw.choice(words)}{draw.randint(10, 99)}abc",
        lambda: f"docs/{draw.choice(words)}/chapter{draw.randint(1, 40)}", lambda: pick(lower, 12, 20) + str(draw.randint(1, 99)),
        lambda: f"{pick(string.digits, 6, 9)}-{pick(string.digits, 4, 6)}x", lambda: f"{word()}.{draw.randint(1, 99)}@{word()}.com",
        lambda: f"{word()}{draw.choice('$#%&*@!') * 3}{draw.randint(1, 99)}", lambda: f"{word()}_{word()}_{word()}({word()}{draw.randint(1, 9)})",
        lambda: "".join(word().title() for _ in range(4)),
        lambda: f"_Z{draw.randint(2, 9)}{word()}{draw.randint(2, 20)}{word()}Ev@@{word().upper()}_{draw.randint(1, 9)}.{draw.randint(1, 30)}",
        lambda: f"{word()}/{word()}_{word()}.{draw.choice(('py', 'html', 'h'))}", lambda: "-" * draw.randint(3, 40),
        lambda: f"https://{word()}.{word()}.org/{word()}/{word().title()}-{word().title()}{draw.randint(1, 99999)}.html",
        lambda: f"http://{word()}.org/{word().upper()}{draw.randint(1, 99999)}", lambda: f"{word().upper()}{draw.randint(1, 9)}_{word()}{word().title()}",
        lambda: pick(string.digits, 7, 16) + draw.choice("$#%&*@!") * draw.randint(0, 3),
        lambda: f"{word()}?{word()}={draw.randint(1, 999)}&{word()}={word()}")
    plain_places = ("see {}", "order no. {}", "file {}", "mail {}@example.com", "version {}", "http://{}/page", "photo {}",
                    "at {}", "room {}", "id {}", "commit of {}", "model {} is sold", "= {}", ": {}", "{}", "https://{}",
                    "<a href=\"{}\">", "class=\"{}\"", "name: '{}'", "<{}>")
    talk = (lambda: word(), lambda: f"{word()} {word()}", lambda: f"{draw.randint(1, 99)} {word()}")
    talk_places = ("the password is {}", "a secret of {}", "key to {}", "forgot your password? {}", "login page {}", "token {}",
                   "keep it secret, {}", "no credentials {}", "passwords must have {}", "sort key: {}", "passphrase {}", "keys = {}",
                   "the secret {}", "tokens: {}", "auth {}", "passphrase is {}", "password {}", "keys '{}'")
    names = (lambda: word(), lambda: f"{word()}_{word()}", lambda: f"{word()}.{word()}", lambda: f"{word()}({word()})", lambda: f"0x{draw.randint(1, 99)}")
    name_places = ("secret = {}", "key = {}", "pwd = {}", "token={}", "key '{}'", "auth: {}", "passphrase={})", "token == {}", "keys = ['{}']")
    quoted = tuple(place for place in short_places if '"{}"' in place or "'{}'" in place)
    examples = []
    for _ in range(n):
        is_secret, in_code = draw.random() < 0.5, draw.random() < 0.5
        values, places = draw.choice(
            ((keys, key_places), (keys, key_places), (short, quoted if in_code else short_places),
             (short, quoted if in_code else short_places), ((phrase,), phrase_places), ((phrase,), phrase_places),
             (short[:5], login_places), ((block,), block_places)) if is_secret else
            ((harmless, plain_places), (harmless, plain_places), (names, name_places) if in_code else (talk, talk_places)))
        value, line = draw.choice(values)(), draw.choice(places)
        around = [" ".join(draw.choices(words, k=draw.randint(0, 4))) for _ in range(2)]
        start = len(around[0]) + 1 + line.index("{}")
        found = list(TOKEN.finditer(f"{around[0]} {line.format(value)} {around[1]}"))
        inside = [is_secret and start <= m.start(1) < start + len(value) for m in found]
        tags = [OUTSIDE if not here else INSIDE if i and inside[i - 1] else BEGIN for i, here in enumerate(inside)]
        examples.append(([m[0] for m in found], tags, in_code))
    return examples


def train_field(n: int = 2500, seed: int = 1) -> SecretField:
    """A field learned from ``n`` made-up lines."""
    return SecretField().learn(training_lines(n, seed))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns find, in order."""
    found = [(m.start(), m.end(), "assign") for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in PATTERNS["access"].finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in PATTERNS["hex"].finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _next_space(text: str, place: int) -> int:
    """The first white space from ``place`` on, so that no token is cut; the end if there is none."""
    space = SPACE.search(text, place)
    return space.start() if space else len(text)


def field_spans(text: str, field: SecretField) -> list[tuple[int, int, str]]:
    """(start, end, ``model``) of what the field tags as secrets in the whole text."""
    stretches: list[list[int]] = []
    logins = {m.start(1): m.end(1) for m in LOGIN.finditer(text)}
    for m in sorted([*CUE.finditer(text), *SHAPE.finditer(text), *LOGIN.finditer(text)], key=lambda m: m.start()):
        if not stretches or m.start() - CONTEXT_CHARS > stretches[-1][1]:
            stretches.append([max(0, m.start() - CONTEXT_CHARS), 0])
        if m.end() + CONTEXT_CHARS > stretches[-1][1]:
            stretches[-1][1] = _next_space(text, m.end() + CONTEXT_CHARS)
    in_code = bool(stretches) and CODE_MARK.search(text) is not None
    found, following = [], 0
    while following < len(stretches):
        low, high = stretches[following]
        following += 1
        while True:
            tokens = list(TOKEN.finditer(text, low, high))
            tags = field.decode([m[0] for m in tokens], in_code)
            if tags[-1] == OUTSIDE or high == len(text):
                break
            # A secret goes on here: read twice as far, with the stretches that this reaches
            high = _next_space(text, 2 * high - low)
            while following < len(stretches) and stretches[following][0] < high:
                high = max(high, stretches[following][1])
                following += 1
        span = None
        for m, tag in zip(tokens, tags):
            if tag == BEGIN:
                span = [m.start(1), logins.get(m.start(1), m.end()), "model"]
                found.append(span)
            elif tag == INSIDE and span:
                span[1] = m.end()
    return [tuple(span) for span in found]


def _covered(span: tuple[int, int, str], base: list[tuple[int, int, str]]) -> bool:
    """Whether the sorted spans of ``base`` together hold all of ``span``."""
    reached = span[0]
    for start, end, _ in base:
        if start <= reached < end:
            reached = end
    return reached >= span[1]


def secret_spans(text: str, field: SecretField) -> list[tuple[int, int, str]]:
    """All spans: those of the patterns, and those of the field that reach beyond them."""
    base = pattern_spans(text)
    more = [span for span in field_spans(text, field) if not _covered(span, base)]
    return sorted(base + more, key=lambda span: (span[0], KINDS.index(span[2])))


def mask_secrets(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``[secret]``."""
    parts, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], MASK]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_documents(docs: DataFrame, field: SecretField) -> DataFrame:
    """Scan the whole text of every row of ``docs``, repeated rows included.

    Columns: doc_id; n_assign, n_access, n_hex, the pattern spans by kind;
    base_sha256, a digest of them; spans, all spans as ``kind:start:end`` in
    code points. A null text counts as empty; an empty table gives no rows.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text if isinstance(text, str) else ""
                spans = secret_spans(text, field)
                base = [span for span in spans if span[2] != "model"]
                kinds = Counter(kind for _, _, kind in base)
                rows.append((kinds["assign"], kinds["access"], kinds["hex"],
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    # Ids travel as text: pandas would round large ones next to a null.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def mask_documents(docs: DataFrame, field: SecretField) -> DataFrame:
    """``docs`` with every secret in ``text`` masked, and ``n_chars``, where it exists, counted anew.

    Texts without secrets, and null ones, stay as they are.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_secrets(text, secret_spans(text, field)), na_action="ignore")

    cleaned = docs.withColumn("text", masked("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cleaned
