"""Capacity-paced patient outreach on PySpark: patient selection, weekly SMS scheduling and outcome reporting."""

from carepace.config import CampaignRun, Policy, ScoreTerm
from carepace.session import build_session
from carepace.sources.dataset import Dataset
from carepace.sources.feeds import Feeds
from carepace.sources.warehouse import Warehouse

__all__ = [
    "CampaignRun",
    "Dataset",
    "Feeds",
    "Policy",
    "ScoreTerm",
    "Warehouse",
    "build_session",
]
