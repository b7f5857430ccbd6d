"""Edge-case rows for every table. All texts, files and model replies are synthetic."""

from datetime import datetime, timedelta
from itertools import cycle, product

NAN = float("nan")
NOON = datetime(2024, 1, 10, 12)
HEADER = (
    "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,"
    "Score,Time,Summary,Text"
)


def make_filler_text(num_tokens: int, word: str = "tea") -> str:
    """Return a text with exactly ``num_tokens`` tokens."""
    return " ".join([word] * num_tokens)


SCORES = [
    *["5", "5.0", " 4 ", "04", "+3", "2.9", "1"],
    *[None, "", "0", "6", "-1", "five", "4/5", "4.", ".5"],
    *["\t4", "4\n", "1e0", "99999999999", "٣"],
]
TEXTS = [
    None,
    "",
    "   ",
    "\t Tabs,  no-break spaces  and\r\nline breaks \n ",
    "don't STOP café _x_ 12 a.b--c <br />",
    "Чай пришёл быстро 👍 この麦茶",
    "İNCİ TEA IS CRÈME at 300 K",
    make_filler_text(19),
    make_filler_text(20),
    make_filler_text(20).upper(),
    f"  {make_filler_text(20)} ",
    make_filler_text(25, "the"),
    "x" * 3000,
    "Berries, shopping and hoping: we tried sensational relational dying skies. "
    + make_filler_text(12, "good"),
    "Awful, awful stale biscuits; generalizations agreed on controlling. "
    + make_filler_text(15, "bad"),
    f" {make_filler_text(512)}  ",
    "\n" + make_filler_text(513, "a b").replace(" ", "\t \r"),
]
_POSITIVE_TEXT = make_filler_text(22, "lovely")
TIMES = [
    *[None, -1, 0, 86_399, 86_400, 1_704_888_000],
    *[4_102_444_799, 4_102_444_800, 1_704_888_000_000],
]
PRODUCTS = ["P1", "P1", "p1", "P2", "", None, "P1 "]

PROBABILITIES = [
    [0.0, 0.0, 0.0, 0.0, 1.0],
    [0.8, 0.05, 0.05, 0.05, 0.05],
    [0.05, 0.7999999999999999, 0.05, 0.05, 0.05],
    [0.1, 0.35, 0.1, 0.35, 0.1],
    [0.15, 0.15, 0.55, 0.15, 0.0],
    [0.9, 0.9, 0.9, 0.9, 0.9],
    [0.0, 0.0, 0.0, 0.0, 0.0],
    None,
    [],
    [0.1, 0.9, 0.0, 0.0],
    [0.1, 0.9, 0.0, 0.0, 0.0, 0.0],
    [None, 0.9, 0.0, 0.0, 0.1],
    [NAN, 0.9, 0.0, 0.0, 0.1],
    [-0.1, 0.9, 0.0, 0.0, 0.2],
    [0.0, 1.1, 0.0, 0.0, 0.0],
]
REPLIES = [
    *[
        "3 stars",
        "1 star",
        "10 stars",
        "LABEL_0",
        "4.5",
        "Rating: 5",
        "12 reasons to say 2",
    ],
    *["45", "5stars", "5星", "é4", "_5", "٣", "(1)", "9", "", None],
]
_REPLY_DELAYS = [
    timedelta(0),
    timedelta(minutes=5),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(microseconds=-1),
    timedelta(days=9),
    timedelta(minutes=59),
]

_VALID_RECORD = (
    '1,P1,U1,"Doe, ""J""",0,1,5,86400,Fine,"Line one\nline two, with a \\ and a \\"""'
)
CSV_FILES = [
    "",
    "",
    HEADER,
    f"{HEADER}\n",
    f"{HEADER}\n{_VALID_RECORD}\n{_VALID_RECORD}",
    f"{HEADER}\n{_VALID_RECORD}\n{_VALID_RECORD}",
    f"{HEADER}\r\n\r\n{_VALID_RECORD}\r\n2,P2,U2,,,,4.0,, padded ,Crème 👍 \r\n\r\n",
    f'\n\n{HEADER.lower()}\n"","","","","","","","","",""\n,,,,,,,,,\n#3,P\n',
    f'{HEADER}\n4,P,U\n5,P,U,N,Jr.,0,0,5,1,Sum,Extra\n6,P,U,N,0,0,5,1,"""",Text,\n',
    f"{HEADER}\n +7 ,P,U,N,-1,007,x,9223372036854775807,S,T\n8,P,U,N,3.0,n/a,5,1e3,S,T\n",
    f"{HEADER}\n9,P,U,N,2147483648,0,5,1,S,T\n9223372036854775808,P,U,N,0, ,5,1,S,T\n",
    HEADER
    + "".join(
        f'\n{i},P,U,N,0,0,{i % 2 * 4 + 1},1,S,"{make_filler_text(20 + i)}\n\n"'
        for i in range(20)
    ),
]


def _make_reviews() -> list[dict]:
    pairs = [
        *product(SCORES[:8], TEXTS),
        *product(SCORES[8:], [make_filler_text(20)]),
        ("5", _POSITIVE_TEXT),
    ]
    return [
        {
            "review_id": i,
            "product_id": product_id,
            "score": score,
            "summary": summary,
            "text": text,
        }
        for i, ((score, text), product_id, summary) in enumerate(
            zip(pairs, cycle(PRODUCTS), cycle(TEXTS[:-1]))
        )
    ]


def _make_review_feed() -> list[dict]:
    """Build edits with tied and out-of-order timestamps, a 70% null column, and duplicates."""
    messages = [
        {
            "message_id": i,
            "sent_at": NOON - timedelta(minutes=i % 3 // 2),
            "review_id": 135 + i % 23,
            "product_id": None if i % 10 < 7 else "P1",
            "score": score,
            "review_time": review_time,
            "text": text,
        }
        for i, score, review_time, text in zip(
            range(100),
            cycle(SCORES[:8]),
            cycle(TIMES),
            cycle([*TEXTS, make_filler_text(21, "unseen"), _POSITIVE_TEXT]),
        )
    ]
    return messages + messages[:20] + messages[:10]


def _make_scored_reviews() -> list[dict]:
    return [
        {
            "review_id": i,
            "product_id": product_id,
            "score": score,
            "summary": summary,
            "text": text,
            "probability": probability,
            "scored_at": NOON + timedelta(hours=i),
        }
        for i, ((score, probability), product_id, summary, text) in enumerate(
            zip(
                product([None, None, 5, 1, 2, 3, 0], PROBABILITIES),
                cycle(PRODUCTS),
                cycle([None, "", "so so", "ok"]),
                cycle([*TEXTS, "GOOD great", "bad awful"]),
            )
        )
    ]


def _make_model_replies() -> list[dict]:
    """Build retries, failures with and without a reply, unknown reviews/models, and duplicates."""
    calls = [
        {
            "reply_id": i,
            "review_id": 3 + i % 113,
            "model_name": model,
            "reply": reply,
            "error_message": error,
            "replied_at": NOON + timedelta(hours=3 + i % 113) + delay,
        }
        for i, model, reply, error, delay in zip(
            range(600),
            cycle(
                ["sentiment", "prompt", "sentiment", "prompt", "sentiment", "Sentiment"]
            ),
            cycle(REPLIES),
            cycle([None] * 9 + ["timeout", ""]),
            cycle(_REPLY_DELAYS),
        )
    ]
    return calls[::-1] + calls[::7]


EDGE_CASE_TABLES = {
    "reviews": _make_reviews(),
    "review_files": [
        {
            "file_id": 50 - i,
            "file_name": "export.csv",
            "received_at": NOON,
            "csv_text": text,
        }
        for i, text in enumerate(CSV_FILES)
    ],
    "review_feed": _make_review_feed(),
    "scored_reviews": _make_scored_reviews(),
    "model_replies": _make_model_replies(),
    "stop_words": [
        {"word": word} for word in ["The", "AND", "we", "don't", "t", "it's \\", ""]
    ],
    "sentiment_words": [
        {"word": word, "stars": stars}
        for word, stars in {
            "awful": 1,
            "bad": 2,
            "good": 4,
            "great": 5,
            "can't": 1,
        }.items()
    ],
}
