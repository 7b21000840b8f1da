"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from packyard.plans.audit import queries as audit
from packyard.plans.mart import queries as mart
from packyard.plans.models import queries as models
from packyard.plans.production import queries as production
from packyard.plans.purchasing import queries as purchasing
from packyard.plans.quality import queries as quality
from packyard.plans.stock import queries as stock

# Every public function in a `queries` module takes a SparkSession and a directory of extracts.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (mart, purchasing, stock, quality, audit, production, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
