"""Business-review analytics and ranking on Apache Spark."""

from starboard.jobs.folders import Folders
from starboard.jobs.training import train
from starboard.models.clusters import fit_user_model
from starboard.models.lines import fit_business_model, fit_checkin_model
from starboard.models.persistence import load_model, save_model
from starboard.models.sentiment import Forest, fit_sentiment_model, star_probabilities
from starboard.operators.features import BusinessFeatures
from starboard.operators.histograms import histogram
from starboard.operators.history import rating_by_year
from starboard.schemas import CoreTables
from starboard.sources.warehouse import Warehouse

__version__ = "0.2.0"

__all__ = [
    "BusinessFeatures",
    "CoreTables",
    "Folders",
    "Forest",
    "Warehouse",
    "fit_business_model",
    "fit_checkin_model",
    "fit_sentiment_model",
    "fit_user_model",
    "histogram",
    "load_model",
    "rating_by_year",
    "save_model",
    "star_probabilities",
    "train",
]
