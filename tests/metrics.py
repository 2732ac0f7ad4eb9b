"""Read Spark SQL metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def metric_values(df: DataFrame, metric_name: str, node_prefix: str = "") -> list[int]:
    """Return the metric's value for each plan node that reports it and whose name starts with `node_prefix`."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
            if node_name.startswith(node_prefix) and node.metrics().contains(
                metric_name
            ):
                values.append(node.metrics().apply(metric_name).value())
    return values
