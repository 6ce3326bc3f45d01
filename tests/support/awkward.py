"""A small set of synthetic exports made up mostly of edge cases.

The chat turns and the deliberately malformed numbers, JSON and vector strings are synthetic too. The data is skewed:
one node, one conversation and one cache key each hold about a third of their table. Timestamps are out of order with
respect to call ids.
"""

import hashlib
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from knotwork.jobs.settings import EXPORTED_AT, VECTOR_SIZE

EMOJI = "\N{OCTOPUS}"
WIDE_TILDE = "\N{FULLWIDTH TILDE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
HUB = "hub"
CHAIN = [f"chain-{number:02}" for number in range(24)]
EDGE_CASE_IDS = [
    "",
    " ",
    "a,b",
    "N1",
    "n1 ",
    EMOJI,
    WIDE_TILDE,
    "o'\"q\\",
    "x" * 255,
    "x" * 256,
    EMOJI * 255,
]
MIXED_IDS = [HUB, *[f"n{number}" for number in range(130)], *EDGE_CASE_IDS]
UNKNOWN_IDS = ["ghost", "Hub", "gone,too"]
TYPES = ["person", "place", "group", "topic", "Person", "", "t" * 101]
NAMES = [
    "Old Harbor",
    "harbor",
    "",
    " a_b ",
    "50% off",
    "a\\b",
    "a\nb",
    f"a{EMOJI}b",
    "(.*)",
    "aab",
    "$^[",
    "n" * 501,
]
SEARCHES = [
    *[None, "", "%", "_", "%%", "arbor", "a_b", "a%b", "\\", "a\\b", "0% "],
    *[EMOJI, f"_{EMOJI}%", ".*", "$^[", "____", "r%r%r"],
]
TAGS = ["river", "trade", "River", "", '["river"]', None]
NUMBERS = [
    *[
        None,
        "",
        " ",
        "7",
        "+7",
        "-0",
        "3.",
        ".5",
        ".",
        "4.12e2",
        "1e",
        "1e400",
        "1e21",
        "1e-7",
        "Infinity",
    ],
    *[
        "-Infinity",
        "inf",
        "NaN",
        "12d",
        "1f",
        "1,204",
        "1_0",
        "0x1F",
        "0X1f",
        "-0x1F",
        "0x",
        "0o17",
        "0b101",
        "0b2",
    ],
    *[
        "0x" + "f" * 24,
        f"\t{NO_BREAK}8\n",
        "9\n",
        "1 2",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ],
]
VALID_JSON = [
    *[
        "{}",
        "[]",
        "[ ]",
        ' ["a", [1]] ',
        "12",
        "-0.5e3",
        '"12"',
        "true",
        "null",
        '{"a": 1, "a": "two", "A": null}',
    ],
    '{"n": 1.5, "s": "1.5", "t": true, "u": "true", "o": {"k": 1, "k": 2}, "l": [], "e": "", "": "{}"}',
    '{"q\\"\\u00e9": "a\\n\\\\", "big": 123456789012345678901234567890, "q": "\\"x"}\n',
]
BROKEN_JSON = [
    *[
        "",
        " ",
        "[",
        "['a']",
        "{a: 1}",
        "[1,]",
        '{"a": 1,}',
        "{} x",
        "1 2",
        "1,2",
        "1]",
        '1,"end":true}',
        "NaN",
        "01",
    ],
    *[
        "+1",
        "1.",
        "tru",
        "True",
        '"a\nb"',
        '"\\x"',
        "[1] // c",
        f"{NO_BREAK}1",
        "[Infinity]",
        '{"a": 1}}',
    ],
]
SOURCES = [
    *["{embedding,llm}", "{}", "", " ", "{ }", "graph", "{graph,}"],
    *['{"a,b", c }', "{{a}}", " {a} ", "{a}\n", "{,}", "{"],
]
MODELS = (
    [("velt-base", "2")] * 4
    + [("velt-base", "1")] * 2
    + [("orsk-mini", "1"), ("velt-base", "")]
)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseTableBuilder(seed).tables()


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice
        self.themes = [
            [self.chance.gauss(0, 1) for _ in range(VECTOR_SIZE)] for _ in range(5)
        ]
        self.texts = {
            node: self.pick(["", "text", f'{EMOJI}\n"x"', node])
            for node in self.some(MIXED_IDS + UNKNOWN_IDS, 60)
        }

    def tables(self) -> dict[str, list[dict]]:
        embeddings = self.unique(
            [self.embedding() for _ in range(420)], "node_id", *self.provenance(HUB)
        )
        return {
            "graph_nodes": [
                self.node(node)
                for node in [*MIXED_IDS, *CHAIN, "alone", "isle-a", "isle-b"]
            ],
            "graph_edges": self.edges(),
            "node_properties": self.with_repeats([self.property() for _ in range(700)]),
            "node_content": [
                self.content(node, text) for node, text in self.texts.items()
            ],
            "node_embeddings": embeddings,
            "embedding_writes": self.log(
                "write_id", [self.write(self.pick(embeddings)) for _ in range(160)]
            ),
            "inferred_edge_runs": [self.inferred_edge(seq) for seq in range(300)],
            "chat_turns": self.unique(
                [self.turn() for _ in range(500)], "conversation_id", "turn_idx"
            ),
            "chat_calls": self.log("call_id", [self.chat_call() for _ in range(500)]),
            "cache_entries": self.unique(
                [self.cache_entry() for _ in range(80)], "cache_name", "key"
            ),
            "cache_calls": self.log("call_id", [self.cache_call() for _ in range(900)]),
            "read_requests": [
                {"request_id": index, **request}
                for index, request in enumerate(self.requests())
            ],
        }

    def some(self, values: list, count: int) -> list:
        return [self.pick(values) for _ in range(count)]

    def hot(self, hot_value, candidates: list):
        return hot_value if self.chance.random() < 1 / 3 else self.pick(candidates)

    def unique(self, rows: list[dict], *key_columns: str) -> list[dict]:
        return list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.some(rows, len(rows) // 10) + [rows[0]] * 40
        return self.chance.sample(with_duplicates, len(with_duplicates))

    def log(self, id_column: str, calls: list[dict]) -> list[dict]:
        return self.with_repeats(
            [{**call, id_column: 7 * index - 50} for index, call in enumerate(calls)]
        )

    def node_id(self) -> str:
        return self.hot(HUB, MIXED_IDS + UNKNOWN_IDS)

    def moment(self, step_seconds: int, max_steps: int) -> datetime:
        """Return a random timestamp on a coarse grid, so that ties and exact boundary values are common."""
        micros = self.pick([0, 0, 0, 1, 999])
        return EXPORTED_AT + timedelta(
            seconds=step_seconds * self.chance.randint(-2, max_steps),
            microseconds=micros,
        )

    def any_time(self) -> datetime | None:
        pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
        return self.pick(
            [
                None,
                pre_epoch,
                EXPORTED_AT,
                self.moment(1800, 60),
                self.moment(-86_400, 90),
            ]
        )

    def node(self, node: str) -> dict:
        timestamps = {"created_at": self.any_time(), "updated_at": self.any_time()}
        return {
            "id": node,
            "name": self.pick(NAMES),
            "type": self.pick(TYPES + TYPES[:4] * 3),
            **timestamps,
        }

    def edges(self) -> list[dict]:
        endpoints = [
            (self.pick(MIXED_IDS + UNKNOWN_IDS), self.node_id()) for _ in range(900)
        ]
        endpoints += [tuple(self.some(MIXED_IDS[:14], 2)) for _ in range(60)]
        weights = [1.0, 1.0, None, 0.0, 0.25, 2.5, -1.0, 900.0, math.nan, math.inf]
        edges = [
            (
                *pair,
                self.pick(["knows"] * 9 + ["nested_in", "k" * 101]),
                self.pick(weights),
            )
            for pair in endpoints
        ]
        edges += [
            (child, parent, "nested_in", 0.5)
            for parent, child in pairwise(["n1", *CHAIN])
        ]
        edges += [
            ("isle-a", "between", "knows", None),
            ("isle-b", "between", "knows", -2.0),
        ]
        return [
            dict(
                zip(("source_id", "target_id", "type", "weight"), edge),
                id=f"e{index}",
                created_at=self.any_time(),
            )
            for index, edge in enumerate(edges)
        ]

    def property(self) -> dict:
        key, value_type, values = self.pick(
            [
                *[("tags", self.pick(["string", None, "date"]), TAGS)] * 3,
                *[(self.pick(["year", "rating", "era"]), "number", NUMBERS)] * 2,
                (
                    self.pick(["verified", "year"]),
                    self.pick(["boolean", "Boolean"]),
                    ["true", "True", "1", None],
                ),
                (self.pick(["aliases", "tags", "name"]), "json", VALID_JSON + [None]),
                (
                    self.pick(["status", "era"]),
                    "string",
                    ["active", "active", "Retired", "retired", None],
                ),
                (
                    self.pick(["name", "type", "", 'k"\n', "k" * 256]),
                    self.pick(["string", "v" * 51]),
                    NAMES + TYPES,
                ),
            ]
        )
        if self.chance.random() < 0.08:
            node = self.pick(MIXED_IDS[1:40])
            malformed_json = self.pick(BROKEN_JSON)
            return {
                "node_id": node,
                "key": "grid",
                "value": malformed_json,
                "value_type": "json",
            }
        return {
            "node_id": self.node_id(),
            "key": key,
            "value": self.pick(values),
            "value_type": value_type,
        }

    def content(self, node: str, text: str) -> dict:
        return {
            "node_id": node,
            "content": text,
            "content_type": self.pick([None, "", "text", "text", "c" * 51]),
            "metadata": self.pick([None, *VALID_JSON * 3, *BROKEN_JSON]),
            "updated_at": self.any_time(),
        }

    def good_vector(self) -> list[float]:
        noise = self.pick([0, 0.2, 0.4, 0.4, 2])
        scale = self.pick([1, 1, 4, 2**-30])
        return [
            scale * (component + self.chance.gauss(0, noise))
            for component in self.pick(self.themes)
        ]

    def vector(self) -> list | None:
        valid = self.good_vector()
        invalid = [
            None,
            [],
            [0.0] * VECTOR_SIZE,
            valid[1:],
            *[[x, *valid[1:]] for x in (None, math.nan, -math.inf)],
        ]
        return valid if self.chance.random() < 0.85 else self.pick(invalid)

    def provenance(self, node: str) -> dict:
        model, version = self.pick(MODELS)
        content = self.pick([self.texts.get(node, ""), str(self.chance.random())])
        content_hash = hashlib.sha256(content.encode()).hexdigest()[:16]
        return {
            "embedding_model": model,
            "embedding_version": version,
            "embedding_hash": content_hash,
        }

    def embedding(self) -> dict:
        node = self.node_id()
        return {
            "node_id": node,
            "embedding": self.vector(),
            **self.provenance(node),
            "generated_at": self.any_time(),
        }

    def write(self, existing: dict) -> dict:
        first, *rest = (f"{component:.5g}" for component in self.good_vector())
        edge_case = self.pick(
            [
                "",
                "NaN",
                "Infinity",
                "1e39",
                "1f",
                "0x1",
                " +.5e1 ",
                "3.",
                "\t1",
                "1,2",
                "1e-60",
            ]
        )
        valid, mutated = (
            f"[{','.join([token, *rest])}]" for token in (first, edge_case)
        )
        zeros = f"[{','.join('0' * VECTOR_SIZE)}]"
        degenerate = self.pick(
            [None, "", "[]", "[ ]", valid[1:], valid[:-9], valid + "\n", zeros]
        )
        text = self.pick([valid, valid, mutated, degenerate])
        hot_key = {
            "node_id": HUB,
            "embedding_model": "velt-base",
            "embedding_version": "2",
            "embedding_hash": "",
        }
        key = self.hot(
            hot_key,
            [
                existing,
                existing,
                self.embedding(),
                {**existing, self.pick(list(hot_key)): None},
            ],
        )
        return {
            **key,
            "embedding": text,
            "generated_at": self.any_time(),
            "called_at": self.moment(60, 999),
        }

    def inferred_edge(self, seq: int) -> dict:
        candidate_ids = (
            MIXED_IDS[:4]
            + MIXED_IDS[60:66]
            + EDGE_CASE_IDS[:3]
            + UNKNOWN_IDS[:1]
            + [CHAIN[20], "alone"]
        )
        return {
            "seq": 1000 - seq,
            "run_no": self.pick([-1, 4, 9]),
            "source_id": self.pick(candidate_ids),
            "target_id": self.hot(HUB, candidate_ids),
            "type": self.pick(["related_to", "related_to", "same_as"]),
            "score": self.pick([0.1, 0.5, 0.7, 0.7, math.nan, math.inf]),
            "sources": self.pick(SOURCES),
            "reasoning": self.pick([None, "", "alike"]),
            "embedding": self.vector(),
            **self.provenance(HUB),
        }

    def message(self) -> dict:
        node_ids = [None, *MIXED_IDS[:12], *EDGE_CASE_IDS[:3], *UNKNOWN_IDS]
        id_lists = [
            None,
            [],
            *[self.some(node_ids, count) for count in (1, 2, 3, 6)],
        ] * 9 + [self.some(MIXED_IDS, 90)]
        return {
            "conversation_id": self.hot(
                "shared", [f"c{number}" for number in range(14)] + ["", "Shared"]
            ),
            "role": self.pick(
                ["user", "assistant", "assistant", "Assistant", "system"]
            ),
            "content": self.pick(
                [None, "", EMOJI, *[f"turn {self.chance.random()}"] * 5]
            ),
            "retrieved_node_ids": self.pick(id_lists),
        }

    def turn(self) -> dict:
        timestamps = {"created_at": self.any_time(), "expires_at": self.any_time()}
        return {
            **self.message(),
            "turn_idx": self.chance.randint(-500, 9000),
            **timestamps,
        }

    def chat_call(self) -> dict:
        call = {
            **self.message(),
            **self.pick([{}] * 14 + [{"conversation_id": None}, {"role": None}]),
        }
        clear_ops = (
            []
            if call["conversation_id"] == "shared" and self.chance.random() < 0.8
            else ["clear"]
        )
        op = self.pick(["append"] * 20 + ["read"] * 12 + ["APPEND", "ping"] + clear_ops)
        limits = [None, 0, -1, 1, 2, 6, 20, 999]
        return {
            **call,
            "op": op,
            "called_at": self.moment(1800, 110),
            "turn_limit": self.pick(limits),
        }

    def cache_entry(self) -> dict:
        return {
            "cache_name": self.pick(["llm", "query", "LLM", ""]),
            "key": self.hot(
                "hot", [f"k{number}" for number in range(12)] + ["", "Hot", "hot "]
            ),
            "value": self.pick([None, "", EMOJI, *[f"v{self.chance.random()}"] * 5]),
            "expires_at": self.pick(
                [None, EXPORTED_AT, self.moment(30, 40), self.moment(86_400, 2)]
            ),
        }

    def cache_call(self) -> dict:
        call = {**self.cache_entry(), **self.pick([{}] * 20 + [{"key": None}])}
        clear_ops = ["clear"] if call["cache_name"] in ("llm", "") else []
        op = self.pick(
            ["get"] * 30 + ["set"] * 16 + ["delete"] * 4 + ["SET", "touch"] + clear_ops
        )
        ttl = self.pick([None, None, 0, -1, 30, 60, 86_400, 2**31 - 1])
        return {**call, "op": op, "called_at": self.moment(30, 40), "ttl_seconds": ttl}

    def request(self, kind: str, **overrides) -> dict:
        """Build a request that also populates the columns used by other request kinds."""
        pairs = [
            ("type", "person"),
            ("name", "harbor"),
            ("tags", "river"),
            ("status", "active"),
        ]
        pairs += [("era", None), (None, "")]
        attributes = [dict(zip(("key", "value"), pair)) for pair in pairs * 2] + [None]
        model, version = self.pick(
            [*MODELS, (None, None), (None, None), ("", "1"), ("VELT-BASE", None)]
        )
        return {
            "kind": kind,
            "node_id": self.pick([None, *MIXED_IDS[:20], *UNKNOWN_IDS]),
            "to_id": self.pick([None, *MIXED_IDS[:20], *EDGE_CASE_IDS]),
            "max_depth": self.pick([None, math.nan, -2.0, 0.0, 1.9, 2.0, 3.0]),
            "search_text": self.pick([None] * 12 + SEARCHES),
            "node_types": self.pick(
                [None, None, [], [None], self.some(TYPES, 4), self.some(TYPES, 4)]
            ),
            "tags": self.pick([None, None, [], self.some(TAGS, 1), self.some(TAGS, 4)]),
            "attribute_values": self.pick(
                [None, None, [], self.some(attributes, 1), self.some(attributes, 2)]
            ),
            "page_offset": self.pick([None, -3, 0, 0, 2, 20, 2**31 - 1]),
            "page_limit": self.pick([None, None, -1, 0, 5, 40, 2**31 - 1]),
            "query_vector": self.vector(),
            "top_k": self.pick([None, 0, -1, 1, 3, 3, 10, 10, 25, 2**31 - 1]),
            "model": model,
            "model_version": version,
            **overrides,
        }

    def requests(self) -> list[dict]:
        endpoints = [(CHAIN[0], CHAIN[20]), (CHAIN[21], CHAIN[0]), (CHAIN[12], "n7")]
        endpoints += [("isle-a", "isle-b"), (HUB, "alone"), (HUB, HUB)]
        depths = [
            (CHAIN[9], 4.5),
            ("isle-a", math.inf),
            ("alone", 2.0),
            ("nowhere", 1.0),
            (HUB, 1.0),
            (HUB, 1.0),
        ]
        counts = {
            "neighbors": 12,
            "path": 14,
            "search": 8,
            "filter": 70,
            "vector": 30,
            "hybrid": 40,
            "other": 1,
        }
        return [
            *[
                self.request("path", node_id=start, to_id=end)
                for start, end in endpoints
            ],
            *[
                self.request("neighbors", node_id=start, max_depth=depth)
                for start, depth in depths
            ],
            *[self.request("search", search_text=text) for text in SEARCHES * 2],
            *[
                self.request(kind)
                for kind, count in counts.items()
                for _ in range(count)
            ],
        ]
