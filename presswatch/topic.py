"""The topic a corpus is cut to: theme patterns, exact theme keys and a lead length."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Topic:
    """A news topic expressed over the feed's theme tokens.

    patterns: matched with SQL ``LIKE '%p%'`` against theme text, where ``_`` is a
        one-character wildcard (so ``ENV_`` also matches ``ENVIRONMENT``).
    keys: theme tokens that count exactly (case-sensitive) in the strict corpus.
    lead: how many leading theme tokens decide leading and strict membership.
    """

    name: str
    patterns: tuple[str, ...]
    keys: tuple[str, ...]
    lead: int = 5

    @classmethod
    def from_json(cls, text: str) -> "Topic":
        raw = json.loads(text)
        return cls(
            name=raw.get("name", "custom"),
            patterns=tuple(raw["patterns"]),
            keys=tuple(raw["keys"]),
            lead=int(raw.get("lead", 5)),
        )


@dataclass(frozen=True)
class StoredCorpus:
    """A strict corpus written before (by ``strict_topic_corpus``), which jobs take in place of a topic."""

    path: str


# The environment topic: the four broad theme patterns and the 24 exact theme keys
# of the feed's environment taxonomy, judged on the first five themes.
ENVIRONMENT = Topic(
    name="environment",
    patterns=(
        "ENV_",
        "MOVEMENT_ENVIRONMENTAL",
        "NATURAL_DISASTER",
        "SELF_IDENTIFIED_ENVIRON_DISASTER",
    ),
    keys=(
        "MOVEMENT_ENVIRONMENTAL",
        "NATURAL_DISASTER",
        "SELF_IDENTIFIED_ENVIRON_DISASTER",
        "ENVIRONMENT",
        "ENV_BIOFUEL",
        "ENV_CARBONCAPTURE",
        "ENV_CLIMATECHANGE",
        "ENV_COAL",
        "ENV_DEFORESTATION",
        "ENV_FISHERY",
        "ENV_FORESTRY",
        "ENV_GEOTHERMAL",
        "ENV_GREEN",
        "ENV_HYDRO",
        "ENV_MINING",
        "ENV_NATURALGAS",
        "ENV_NUCLEARPOWER",
        "ENV_OIL",
        "ENV_OVERFISH",
        "ENV_SOLAR",
        "ENV_SPECIESENDANGERED",
        "ENV_SPECIESEXTINCT",
        "ENV_WATERWAYS",
        "ENV_WINDPOWER",
    ),
    lead=5,
)

TOPICS = {"environment": ENVIRONMENT}


@dataclass(frozen=True)
class StoredMentions:
    """Mentions written before (by ``mention_store``) for a corpus, which jobs take in place of a topic and the mention feed.

    Jobs that need more of the articles than topic flag and tone read ``corpus`` too.
    """

    path: str
    corpus: Topic | StoredCorpus = ENVIRONMENT


# What the jobs take to know which articles are on the topic.
AnyCorpus = Topic | StoredCorpus | StoredMentions


def resolve_topic(spec: str | None) -> Topic:
    """A topic by registered name, or from a JSON object / JSON file path."""
    if spec is None or spec in TOPICS:
        return TOPICS[spec or "environment"]
    text = spec
    if not spec.lstrip().startswith("{"):
        with open(spec, encoding="utf-8") as fh:
            text = fh.read()
    return Topic.from_json(text)
