"""Generate a small e-commerce test dataset of edge cases. All rows, including the malformed ones, are synthetic."""

import csv
import io
import json
import math
from random import Random

from shopsignal.model.registry import PURCHASE_MODEL
from shopsignal.schemas import EVENT_COLUMNS, FEATURE_COLUMNS
from tests.helpers import NOVEMBER_START_EPOCH, format_timestamp, to_utc_datetime

BOT_ID = "robot"

# Gaps between events, in seconds, on both sides of every time threshold used by the jobs.
_EVENT_GAPS = (
    0,
    0,
    1,
    1,
    7,
    30,
    59,
    60,
    119,
    120,
    121,
    1799,
    1800,
    1801,
    3600,
    3601,
    86_400,
    604_800,
)
_DELAYS = (0, 0.25, 1, 2, 5, 30, 600, 7200, 7200.5, 7201, -300, -300.5, 200_000)
_EDGE_CASE_VALUES = {
    "event_time": (
        *(
            None,
            "",
            "2019-11-31 10:00:00 UTC",
            "2019-11-01 10:00:00",
            " 2019-11-01 10:00:00 UTC",
        ),
        *(
            "2019-11-01 24:00:00 UTC",
            "1969-12-31 23:59:59 UTC",
            "1500-03-01 00:00:00 UTC",
            "9999-12-30 00:00:00 UTC",
        ),
    ),
    "event_type": (None, "", "VIEW", "cart ", "remove_from_cart"),
    "product_id": (None, -(2**63), 2**63 - 1),
    "category_id": (None, "", "a:b", "é", "z"),
    "user_id": (None, -5, 2**63 - 1),
    "user_session": (None, "", " ", "S1", 'a,"b"', "gäst-会"),
    "price": (None, 0.0, -1.0, math.nan, math.inf, -math.inf),
}
_MALFORMED_PAYLOADS = (
    *(
        None,
        b"",
        b" ",
        b"ping",
        b"null",
        b"12",
        b"[]",
        b"{}",
        b'[{"user_session": "s1"}]',
    ),
    *(b'{"user_session": "s1", "pri', b'{"user_session": "\xff"}', b"\x9c\xf8"),
    b'{"user_session": "s1", "product_id": "12", "price": "1.5"}',
    b'{"user_session": "s1", "user_id": 1.5, "price": "NaN", "category_id": 2053013555631882655}',
    b'{"user_session": "s2", "product_id": 99999999999999999999, "price": 3, "Price": true, "extra": {"price": []}}',
)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each standard table, keyed by table name."""
    rng = Random(seed)
    events = _generate_events(rng, sessions=300)
    runs = _runs()
    return {
        "events_raw": events,
        "topic_messages": _generate_messages(
            rng, _generate_events(rng, sessions=120, first_session=240)
        ),
        "export_lines": _generate_export_lines(
            rng, rng.sample(events, 300) + _generate_events(rng, sessions=15)
        ),
        "labeled_sessions": _generate_labeled_sessions(rng),
        "scoring_requests": _generate_requests(rng, events),
        "scored_sessions": _generate_scored_sessions(rng),
        "model_runs": runs,
        "forest_nodes": [
            node
            for run in runs
            if run["model_version"]
            for node in _generate_forest(rng, run["run_id"])
        ],
    }


def _generate_events(rng: Random, sessions: int, first_session: int = 0) -> list[dict]:
    """Generate sessions starting around midnight, plus a bot with a third of the rows. `second` is the true epoch time."""
    events = []

    def add_session_events(
        session_id: str,
        user_id: int,
        epoch_seconds: int,
        gaps: list[int],
        event_types: list[str],
    ) -> None:
        for gap in gaps:
            epoch_seconds += gap
            product_id = rng.randrange(3 if rng.random() < 0.7 else 40)
            values = (
                format_timestamp(epoch_seconds),
                rng.choice(event_types),
                product_id,
                str(product_id % 3),
                user_id,
                session_id,
                product_id / 4,
            )
            events.append(dict(zip(EVENT_COLUMNS, values), second=epoch_seconds))

    for session_no in range(first_session, first_session + sessions):
        start = (
            NOVEMBER_START_EPOCH
            + 86_400 * rng.randrange(-8, 8)
            - rng.choice(_EVENT_GAPS)
        )
        event_types = ["view"] * 3 + rng.choice(
            [[], [], ["cart"], ["cart", "cart", "purchase", "purchase"]]
        )
        for _ in range(1 + (rng.random() < 0.15)):
            add_session_events(
                f"s{session_no}",
                rng.randrange(120),
                start,
                rng.choices(_EVENT_GAPS, k=rng.randint(1, 9)),
                event_types,
            )
    bot_gaps = rng.choices([0, 1, 2] * 40 + list(_EVENT_GAPS[:-1]), k=len(events) // 2)
    add_session_events(
        BOT_ID,
        1_000,
        NOVEMBER_START_EPOCH - 4 * 86_400,
        bot_gaps,
        ["view"] * 8 + ["cart", "purchase"],
    )

    for event in events:
        for column, values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.02 and not (
                column == "price" and event["user_session"] == BOT_ID
            ):
                event[column] = rng.choice(values)
    events += (
        rng.sample(events, len(events) // 20)
        + [dict.fromkeys(EVENT_COLUMNS) | {"second": NOVEMBER_START_EPOCH}] * 3
    )
    rng.shuffle(events)
    return events


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    """Generate topic messages from the events and some malformed payloads, in broker arrival order."""
    arrivals = [
        (NOVEMBER_START_EPOCH + rng.randrange(86_400), payload)
        for payload in _MALFORMED_PAYLOADS * 2
    ]
    for event in events:
        fields = {
            column: event[column]
            for column in rng.sample(EVENT_COLUMNS, len(EVENT_COLUMNS))
        }
        event_json = json.dumps(
            fields, ensure_ascii=False, indent=rng.choice([None, 1])
        ).replace("Infinity", "1e999")
        arrivals.append((event["second"] + rng.choice(_DELAYS), event_json.encode()))

    offsets, messages = [0, 2**18 - 100, 2**40], []
    for arrival_time, payload in sorted(arrivals, key=lambda message: message[0]):
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 40 + [2, 7, 2**19])
        messages.append(
            {
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "broker_time": to_utc_datetime(arrival_time),
            }
            | {"payload": payload}
        )
    return messages


def _generate_export_lines(rng: Random, events: list[dict]) -> list[dict]:
    headers = {
        "plain.csv": EVENT_COLUMNS,
        "reordered.csv": ("brand", *reversed(EVENT_COLUMNS)),
        "no_price.csv": EVENT_COLUMNS[:-1],
        "headerless.csv": EVENT_COLUMNS,
    }
    numeric_edge_cases = (
        "12.0",
        "abc",
        " 7 ",
        "+7",
        " ",
        "1,5",
        "1e3",
        ".5",
        "9223372036854775808",
        "0x1F",
        "1d",
    )
    rows = []
    for file_no, (file_name, header) in enumerate(headers.items()):
        lines = []
        for event in events[file_no :: len(headers)]:
            record = event | {
                "brand": 'a "b", c',
                "price": str(event["price"] or "").replace("nan", "NaN"),
            }
            if rng.random() < 0.15:
                record[rng.choice(["product_id", "user_id", "price"])] = rng.choice(
                    numeric_edge_cases
                )
            lines.append(
                format_csv_line(
                    [record[column] for column in header], quote_all=rng.random() < 0.2
                )
            )
        lines.append(
            format_csv_line(map({"user_session": "s1", "price": "NaN"}.get, header))
        )
        lines += [
            "",
            "short",
            lines[0] + ",surplus",
            lines[1],
            '"unclosed,1',
            'stray"quote',
            format_csv_line(header),
        ]
        first_line_no = 2 if file_name == "headerless.csv" else 1
        for line_no, text in enumerate(
            [format_csv_line(header), *lines], first_line_no
        ):
            rows.append({"file_name": file_name, "line_no": line_no, "line_text": text})
    return rows


def format_csv_line(fields, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(fields)
    return buffer.getvalue()


def _generate_features(rng: Random) -> dict:
    view_count = int(rng.paretovariate(1.2))
    cart_count = rng.choice([0, 0, 0, 1, 2])
    return dict(
        zip(
            FEATURE_COLUMNS,
            (
                view_count,
                cart_count,
                rng.randrange(-2, 40 * view_count) / 4,
                rng.choice(_EVENT_GAPS),
            ),
        )
    )


def _generate_labeled_sessions(rng: Random) -> list[dict]:
    rows = [
        {"user_session": f"old{session_no}", **_generate_features(rng)}
        for session_no in range(500)
    ]
    for row in rows:
        row["label"] = int(rng.random() < 0.05 + 0.3 * row["cart_count"])
    rows[0]["label"], rows[1]["total_session_value"], rows[2]["total_session_value"] = (
        2,
        math.nan,
        math.inf,
    )
    rows[3]["user_session"], rows[4]["user_session"] = "", " Gäst-会 "
    return rows


def _generate_requests(rng: Random, events: list[dict]) -> list[dict]:
    requests = []
    for request_id, event in enumerate(rng.sample(events, 400)):
        received_at = to_utc_datetime(
            event["second"] + rng.choice([0, 0.5, -0.5, 1, -3600, -3600.5, -3599.5, 90])
        )
        features = {
            name: float(value) for name, value in _generate_features(rng).items()
        }
        if rng.random() < 0.15:
            features[rng.choice(FEATURE_COLUMNS)] = rng.choice(
                [None, math.nan, -math.inf, -1.5, 1e300]
            )
        requests.append(
            {
                "request_id": request_id,
                "received_at": received_at,
                "user_session": event["user_session"],
                **features,
            }
        )
    return requests + rng.sample(requests, 30)


def _generate_scored_sessions(rng: Random) -> list[dict]:
    """Generate scored sessions. Run 2 has few distinct scores, run 3 no purchases, run 4 no labels, and run 99 no `model_runs` row."""
    rows = []
    for session_no in range(400):
        purchased = int(rng.random() < 0.3)
        for run_id in rng.sample([1, 2, 3, 4, 99], rng.randint(1, 4)):
            score = round(
                rng.random() ** (0.5 if purchased else 2), 1 if run_id == 2 else 4
            )
            if rng.random() < 0.1:
                score = rng.choice([0.0, 1.0, 0.5, 0.35, -0.1, 1.5, math.nan])
            label = {3: 0, 4: None}.get(
                run_id, rng.choice([purchased] * 12 + [None, 2, 1 - purchased])
            )
            scored_at = to_utc_datetime(
                NOVEMBER_START_EPOCH + rng.choice([-0.5, 0, 86_399.5, 86_400])
            )
            rows.append(
                {
                    "user_session": f"{'éZa'[session_no % 3]}{session_no}",
                    "run_id": run_id,
                    "scored_at": scored_at,
                }
                | {"score": score, "label": label}
            )
    return rows


def _runs() -> list[dict]:
    """Return model runs covering duplicate and out-of-order versions, null registration times, failures and other model names."""
    runs = [
        (1, PURCHASE_MODEL, 2, -5),
        (2, PURCHASE_MODEL, 1, -3),
        (3, PURCHASE_MODEL, 10, 0),
        (4, PURCHASE_MODEL, 10, 3),
        (5, PURCHASE_MODEL, 9, None),
        (6, PURCHASE_MODEL, None, None),
        (7, PURCHASE_MODEL.lower(), 11, 1),
        (8, "NeverFinished", None, None),
    ]
    return [
        {
            "run_id": run_id,
            "model_name": name,
            "model_version": version,
            "started_at": to_utc_datetime(NOVEMBER_START_EPOCH - 10**6),
        }
        | {
            "registered_at": (
                None
                if day_offset is None
                else to_utc_datetime(NOVEMBER_START_EPOCH + 86_400 * day_offset)
            )
        }
        | {"num_trees": 3, "max_depth": 4, "logged_auc": version and 0.8}
        for run_id, name, version, day_offset in runs
    ]


def _generate_forest(rng: Random, run_id: int) -> list[dict]:
    """Generate three unbalanced trees, the last a single leaf, with split thresholds that feature values can equal exactly."""
    nodes = []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> None:
        node = {"feature_index": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
        if remaining_depth and (node_no == 0 or rng.random() < 0.8):
            node["feature_index"], node["threshold"] = rng.randrange(4), rng.choice(
                [0.0, 1.0, 2.0, 4.5, 60.0]
            )
            node["left_no"], node["right_no"] = 2 * node_no + 2, 2 * node_no + 1
            for child_key in ("left_no", "right_no"):
                build_subtree(tree_no, node[child_key], remaining_depth - 1)
        weights = {"weight_0": rng.uniform(0, 9), "weight_1": rng.uniform(0, 9)}
        nodes.append(
            {
                "run_id": run_id,
                "tree_no": tree_no,
                "node_no": node_no,
                **node,
                **weights,
            }
        )

    for tree_no, depth in enumerate([4, 3, 0]):
        build_subtree(tree_no, 0, depth)
    return nodes
