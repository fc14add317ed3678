"""Default parameters of the telemetry jobs.

The defaults are those of the live moderation job: 3-second tumbling
windows, a flood threshold of 9 events per window, an idle threshold of 4
idle events per window and the mask ``***``. Every job takes them as
parameters, so a deployment can retune them without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    window: str = "3 seconds"
    flood_threshold: int = 9
    idle_threshold: int = 4
    mask: str = "***"
    # Up to this many vocabulary words are searched by one pattern; longer
    # vocabularies are joined to the chat instead.
    pattern_words: int = 5000
    # Pauses longer than this split playtime into separate sittings.
    max_gap_ms: int = 300_000
    # Lists (allowlist, blocklist) are broadcast only up to this many rows;
    # beyond it the join falls back to a shuffle join with AQE skew handling.
    broadcast_row_limit: int = 2_000_000
    # Time-bucket width used to split hot keys before ordered (lag/lead)
    # work; see playerlens.operators.sequence.
    order_bucket_ms: int = 300_000
    alert_subject: str = "Idle warning"
    alert_template: str = "Player {player_id}: at {time} in game {game_id} your role {role_id} was idle."


DEFAULTS = Settings()

# Action codes of the event record.
IDLE, ATTACK_PLAYER, ATTACK_MONSTER, BUY_ITEM, CHAT = 0, 1, 2, 3, 4
# Monster types 2 (Tyrant) and 3 (Overlord) are the bosses.
BOSS_MONSTER_TYPES = (2, 3)
# target_type codes of the metric table: 1 = per game, 2 = per role.
TARGET_GAME, TARGET_ROLE = 1, 2
