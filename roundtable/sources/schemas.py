"""Declared schemas of the game tables, with their defaults and keys.

Ids are ``bigint``; timestamps are UTC instants.  The declarations mirror the game's
database schema after both of its migrations (daily challenges and word diversity).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, T, D, I, B = LongType(), StringType(), TimestampType(), DateType(), IntegerType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "profiles": _schema(("id", L), ("username", S), ("created_at", T)),
    "signups": _schema(("id", L), ("email", S), ("raw_user_meta_data", S), ("ts", T)),
    "game_groups": _schema(("id", L), ("name", S), ("invite_code", S), ("created_by", L), ("created_at", T)),
    "group_members": _schema(("id", L), ("group_id", L), ("user_id", L), ("joined_at", T)),
    "words": _schema(("id", L), ("word", S), ("definition", S), ("example_sentence", S)),
    "rounds": _schema(("id", L), ("group_id", L), ("word_id", L), ("truth_holder_id", L), ("phase", S),
                      ("created_at", T), ("round_type", S), ("round_date", D), ("review_round_ids", ArrayType(L))),
    "submissions": _schema(("id", L), ("round_id", L), ("user_id", L), ("definition", S), ("is_truth", B),
                           ("created_at", T)),
    "votes": _schema(("id", L), ("round_id", L), ("voter_id", L), ("submission_id", L), ("created_at", T)),
    "review_completions": _schema(("id", L), ("round_id", L), ("user_id", L), ("score", I), ("total", I),
                                  ("completed_at", T)),
    "group_progress": _schema(("group_id", L), ("words_completed", I), ("cycle_count", I), ("review_due", B),
                              ("current_streak", I), ("longest_streak", I), ("last_active_date", D),
                              ("updated_at", T)),
    "api_calls": _schema(("call_id", L), ("fn", S), ("actor_id", L), ("group_id", L), ("round_id", L),
                         ("target_user_id", L), ("invite_code", S), ("ts", T), ("received_at", T)),
}

# The eleven raw tables in the order reports list them.
TABLES = ("profiles", "signups", "game_groups", "group_members", "words", "rounds", "submissions", "votes",
          "review_completions", "group_progress", "api_calls")

# The nine tables of the game database proper (signups and the call log come from outside it).
GAME_TABLES = ("profiles", "game_groups", "group_members", "words", "rounds", "submissions", "votes",
               "review_completions", "group_progress")

# Column defaults of the game schema.  ``now`` and ``today`` are filled from job parameters.
DEFAULTS: dict[str, dict[str, object]] = {
    "profiles": {"created_at": "now"},
    "game_groups": {"created_at": "now"},
    "group_members": {"joined_at": "now"},
    "rounds": {"phase": "submitting", "created_at": "now", "round_type": "word", "round_date": "today"},
    "submissions": {"is_truth": False, "created_at": "now"},
    "votes": {"created_at": "now"},
    "review_completions": {"score": 0, "total": 0, "completed_at": "now"},
    "group_progress": {"words_completed": 0, "cycle_count": 0, "review_due": False, "current_streak": 0,
                       "longest_streak": 0, "updated_at": "now"},
}

# Primary and unique keys with their constraint names.
UNIQUE_KEYS: dict[str, list[tuple[str, tuple[str, ...]]]] = {
    "profiles": [("profiles_pk", ("id",)), ("profiles_username", ("username",))],
    "game_groups": [("groups_pk", ("id",)), ("groups_invite_code", ("invite_code",))],
    "group_members": [("members_pk", ("id",)), ("members_pair", ("group_id", "user_id"))],
    "words": [("words_pk", ("id",)), ("words_word", ("word",))],
    "rounds": [("rounds_pk", ("id",))],
    "submissions": [("submissions_pk", ("id",)), ("submissions_pair", ("round_id", "user_id"))],
    "votes": [("votes_pk", ("id",)), ("votes_pair", ("round_id", "voter_id"))],
    "review_completions": [("reviews_pk", ("id",)), ("reviews_pair", ("round_id", "user_id"))],
    "group_progress": [("progress_pk", ("group_id",))],
}

# Columns declared NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "profiles": ("id", "username"),
    "game_groups": ("id", "name", "invite_code"),
    "group_members": ("id",),
    "words": ("id", "word", "definition"),
    "rounds": ("id", "round_type", "round_date"),
    "submissions": ("id", "definition"),
    "votes": ("id",),
    "review_completions": ("id", "score", "total"),
    "group_progress": ("group_id", "words_completed", "cycle_count", "review_due", "current_streak",
                       "longest_streak"),
}

# Foreign keys: (table, column, parent table).  "users" means profiles plus signups.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("game_groups", "created_by", "users"),
    ("group_members", "group_id", "game_groups"),
    ("group_members", "user_id", "users"),
    ("rounds", "group_id", "game_groups"),
    ("rounds", "word_id", "words"),
    ("rounds", "truth_holder_id", "users"),
    ("submissions", "round_id", "rounds"),
    ("submissions", "user_id", "users"),
    ("votes", "round_id", "rounds"),
    ("votes", "voter_id", "users"),
    ("votes", "submission_id", "submissions"),
    ("review_completions", "round_id", "rounds"),
    ("review_completions", "user_id", "users"),
    ("group_progress", "group_id", "game_groups"),
)

# References that refuse the delete of the row they name; all others go with it.
RESTRICTED = (("game_groups", "created_by"), ("rounds", "word_id"), ("rounds", "truth_holder_id"))

# Allowed values of the checked text columns of rounds.
DOMAINS: dict[str, tuple[str, ...]] = {
    "phase": ("submitting", "voting", "results"),
    "round_type": ("word", "review"),
}

# Call types of the game's server functions.
ENSURE = "ensure_daily_challenge"
COMPLETE = "complete_challenge"
JOIN = "join_group"
LEAVE = "leave_group"
GAME_CALLS = (ENSURE, COMPLETE, JOIN, LEAVE)
