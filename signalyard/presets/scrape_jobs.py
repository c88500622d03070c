"""Relabelling rules for the six Prometheus scrape jobs of a Kubernetes cluster."""

from signalyard.operators.relabel import ADDRESS, CopyLabels, Keep, Replace

SCHEME = "__scheme__"
METRICS_PATH = "__metrics_path__"
PROBE_TARGET = "__param_target"

# Prefixes of service discovery labels and of the annotations that configure scraping.
_META_PREFIX = "__meta_kubernetes_"
_POD_ANNOTATION_PREFIX = "__meta_kubernetes_pod_annotation_prometheus_io_"
_SERVICE_ANNOTATION_PREFIX = "__meta_kubernetes_service_annotation_prometheus_io_"

_NAMESPACE_RULE = Replace("kubernetes_namespace", [f"{_META_PREFIX}namespace"])
_NODE_LABELS_RULE = CopyLabels(f"{_META_PREFIX}node_label_(.+)")
_SERVICE_LABEL_RULES = (
    CopyLabels(f"{_META_PREFIX}service_label_(.+)"),
    _NAMESPACE_RULE,
    Replace("kubernetes_name", [f"{_META_PREFIX}service_name"]),
)


def _build_endpoint_rules(annotation_prefix: str) -> tuple[Replace, ...]:
    return (
        Replace(METRICS_PATH, [f"{annotation_prefix}path"], "(.+)"),
        Replace(
            ADDRESS, [ADDRESS, f"{annotation_prefix}port"], r"(.+):\d+;(\d+)", "$1:$2"
        ),
    )


SCRAPE_JOBS = {
    "kubernetes-apiservers": (
        Keep(
            [
                f"{_META_PREFIX}namespace",
                f"{_META_PREFIX}service_name",
                f"{_META_PREFIX}endpoint_port_name",
            ],
            "default;kubernetes;https",
        ),
    ),
    "kubernetes-nodes": (_NODE_LABELS_RULE,),
    "kubernetes-service-endpoints": (
        Keep([f"{_SERVICE_ANNOTATION_PREFIX}scrape"], "true"),
        Replace(SCHEME, [f"{_SERVICE_ANNOTATION_PREFIX}scheme"], "(https?)"),
        *_build_endpoint_rules(_SERVICE_ANNOTATION_PREFIX),
        *_SERVICE_LABEL_RULES,
    ),
    "kubernetes-services": (
        Keep([f"{_SERVICE_ANNOTATION_PREFIX}probe"], "true"),
        Replace(PROBE_TARGET, [ADDRESS]),
        Replace(ADDRESS, replacement="blackbox"),
        Replace("instance", [PROBE_TARGET]),
        *_SERVICE_LABEL_RULES,
    ),
    "kubernetes-pods": (
        Keep([f"{_POD_ANNOTATION_PREFIX}scrape"], "true"),
        *_build_endpoint_rules(_POD_ANNOTATION_PREFIX),
        CopyLabels(f"{_META_PREFIX}pod_label_(.+)"),
        _NAMESPACE_RULE,
        Replace("kubernetes_pod_name", [f"{_META_PREFIX}pod_name"]),
    ),
    "kubernetes-cadvisor": (
        _NODE_LABELS_RULE,
        Replace(ADDRESS, replacement="kubernetes.default.svc:443"),
        Replace(
            METRICS_PATH,
            [f"{_META_PREFIX}node_name"],
            "(.+)",
            "/api/v1/nodes/$1/proxy/metrics/cadvisor",
        ),
    ),
}
