"""Business settings of the call classification, with the production values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CallRules:
    """Thresholds and labels the per-call rules use.

    The defaults are the values the reporting table has always been built
    with; change them only together with the dashboard that reads it.
    """

    # A handled call is within service level when it waited strictly less.
    service_level_wait_s: int = 45
    # A handled call is within the handle-time target when its total time is
    # strictly less (wait included).
    handle_target_total_s: int = 251
    # Opening hours: hour of the call start, both ends included.
    open_hour_first: int = 6
    open_hour_last: int = 23
    # Slot length in seconds (half hours).
    slot_s: int = 1800
    # Campaign labels, searched in this order inside the call mode.
    campaigns: tuple[str, ...] = ("VIP", "ATC")
    other_campaign: str = "Otro"
    inbound: str = "Entrante"
    outbound: str = "Saliente"
    handled_states: tuple[str, ...] = ("Atendida", "Completada")
    answered_state: str = "Atendida"
    abandoned_state: str = "Abandonada"
    # Placeholder for "no reason given" and what each column shows instead.
    placeholder: str = "-"
    default_reason: str = "Consulta"
    default_subreason: str = "Otras Consultas"
    # The customer type carries a 6-character code prefix; the label kept is
    # at most 15 characters long.
    customer_type_start: int = 7
    customer_type_length: int = 15
    in_level: str = "NS-Dentro"
    out_of_level: str = "NS-Fuera"
    not_applicable: str = "No-aplica"
    open_label: str = "OK"
    closed_label: str = "NO_OK"


DEFAULT_RULES = CallRules()
