"""End-to-end orchestration of the scheduled daily load."""

from collections.abc import Sequence
from dataclasses import replace

from lendmart.model import ValidationError
from lendmart.quality.feed_checks import require_non_empty
from lendmart.quality.star_checks import validate_star
from lendmart.sources.versions import APPENDED
from lendmart.staging.deliveries import Delivery
from lendmart.staging.ingest import ingest
from lendmart.warehouse.publish import Destination
from lendmart.warehouse.store import Warehouse
from lendmart.warehouse.transform import LoadRules, transform, unfinished_transform

_BEGUN, _PUBLISHED = ".begun", ".published"


def run_daily_load(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    destination: Destination,
    load_id: str,
    rules: LoadRules = LoadRules(),
    strict: bool = False,
    halt_on_empty: bool = False,
) -> None:
    """Ingest, transform, validate and publish. Each phase runs only if the previous one succeeded.

    Invalid records are quarantined. `halt_on_empty` aborts before the transform if a staging table
    is empty, since a missing feed would null out stored amounts. `strict` does the same and also
    fails on any record that would be quarantined. To resume after a failure, rerun with the same
    `load_id`; rerunning a completed load is a no-op.
    """
    if warehouse.runs.find(load_id + _PUBLISHED):
        return
    rules = replace(rules, strict=strict or rules.strict)
    _record_milestone(warehouse, load_id + _BEGUN)
    with warehouse.log.run("daily_run", f"Load {load_id}"):
        ingest(warehouse, deliveries, load_id, strict=rules.strict)
        staged = warehouse.staged_feeds()
        if halt_on_empty or rules.strict:
            require_non_empty(staged)
        transform(warehouse, staged, load_id, rules)
        check_and_publish(warehouse, destination)
        _record_milestone(warehouse, load_id + _PUBLISHED)


def find_unfinished_load(warehouse: Warehouse) -> str | None:
    """Return the load ID of the latest run or transform if it did not complete, else None."""
    if load_id := unfinished_transform(warehouse):
        return load_id
    milestones = [version.tag for version in warehouse.runs.committed()]
    started_ids = [
        tag.removesuffix(_BEGUN) for tag in milestones if tag.endswith(_BEGUN)
    ]
    return (
        started_ids[-1]
        if started_ids and started_ids[-1] + _PUBLISHED not in milestones
        else None
    )


def check_and_publish(warehouse: Warehouse, destination: Destination) -> None:
    """Publish the star schema. Fails if a load is unfinished or a constraint is violated."""
    with warehouse.log.run("publish"):
        if load_id := unfinished_transform(warehouse):
            raise ValidationError(
                f"Load {load_id} is unfinished; run it again before publishing"
            )
        star = warehouse.star()
        validate_star(star)
        destination.deliver(star)


def _record_milestone(warehouse: Warehouse, milestone: str) -> None:
    warehouse.runs.write_once(APPENDED, milestone, lambda path: None)
