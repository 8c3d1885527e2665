"""Order-risk analytics on Spark: from shop exports to labels, features, reports and scores."""

from ordersentry.session import build_session
from ordersentry.settings import Settings
from ordersentry.sources.shop import Shop
from ordersentry.sources.workspace import Workspace

__all__ = ["Settings", "Shop", "Workspace", "build_session"]
