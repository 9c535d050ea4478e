"""What a team can tune in the broker scorecard without touching its logic."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSettings:
    """Weights, thresholds, status lists and labels of the scorecard and its follow-up flags."""

    # weights of the team benchmarks: mean logins, leads per visit, offers per visit, closings per offer
    weight_logins: float = 0.15
    weight_leads: float = 0.10
    weight_offers: float = 0.10
    weight_closings: float = 0.65

    # share of the team value below which a funnel stage is weak, and the diagnoses in priority order
    weak_share: float = 0.4
    low_logins: str = "No ingresa al portal"
    low_leads: str = "Pocos clientes - Problema de Leads"
    low_offers: str = "Visita pero no oferta - Problema de perfilamiento"
    low_closings: str = "Oferta pero no cierra - Problema de cierre"
    healthy: str = "Va bien - Motivalo !!"

    # performance tiers, and the shares of the team's mean closings that separate them
    tiers: tuple[str, ...] = ("Amateur", "Avanzado", "Master", "Senior")
    tier_limits: tuple[float, ...] = (0.25, 0.50, 0.75)

    # lead statuses that count as open (exact; note the empty string and the four leading spaces)
    open_statuses: tuple[str, ...] = (
        "", "buscando", "interesado-ver mas opciones", "interesado-volver a llamar",
        "    pendiente aprobacion habicredit", "segunda visita", "interesado-inmueble vendido")
    postponed_status: str = "aplazado"
    # visit statuses still pending (NULL also counts as pending)
    pending_visit_statuses: tuple[str, ...] = ("Confirmada", "Reagendada")


DEFAULTS = ReportSettings()
