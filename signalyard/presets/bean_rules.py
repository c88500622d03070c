"""Rules that map JMX MBeans to metric names and labels for four JVM services.

Existing dashboards and alerts depend on these patterns, metric names and labels. Rule order
matters: an earlier, broader rule shadows a later one.
"""

from signalyard.operators.beans import BeanNaming, BeanRule

KAFKA = BeanNaming(
    "kafka",
    lower_metric_names=True,
    rules=(
        BeanRule(
            r"kafka.cluster<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value",
            "kafka_cluster_$1_$2",
            {"topic": "$3", "partition": "$4"},
        ),
        BeanRule(
            r"kafka.log<type=Log, name=(.+), topic=(.+), partition=(.+)><>Value",
            "kafka_log_$1",
            {"topic": "$2", "partition": "$3"},
        ),
        BeanRule(
            r"kafka.controller<type=(.+), name=(.+)><>(Count|Value)",
            "kafka_controller_$1_$2",
        ),
        BeanRule(r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2"),
        BeanRule(
            r"kafka.network<type=(.+), name=(.+)PerSec, request=(.+)><>Count",
            "kafka_network_$1_$2_total",
            {"request": "$3"},
        ),
        BeanRule(
            r"kafka.network<type=(.+), name=(\w+), networkProcessor=(.+)><>Count",
            "kafka_network_$1_$2",
            {"request": "$3"},
        ),
        BeanRule(
            r"kafka.network<type=(.+), name=(\w+), request=(\w+)><>Count",
            "kafka_network_$1_$2",
            {"request": "$3"},
        ),
        BeanRule(r"kafka.network<type=(.+), name=(\w+)><>Count", "kafka_network_$1_$2"),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
            "kafka_server_$1_$2_total",
            {"topic": "$3"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+)PerSec\w*><>Count",
            "kafka_server_$1_$2_total",
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
            "kafka_server_$1_$2",
            {"clientId": "$3", "topic": "$4", "partition": "$5"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
            "kafka_server_$1_$2",
            {"topic": "$3", "partition": "$4"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+), topic=(.+)><>(Count|Value)",
            "kafka_server_$1_$2",
            {"topic": "$3"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>(Count|Value)",
            "kafka_server_$1_$2",
            {"clientId": "$3", "broker": "$4:$5"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>(Count|Value)",
            "kafka_server_$1_$2",
            {"clientId": "$3"},
        ),
        BeanRule(
            r"kafka.server<type=(.+), name=(.+)><>(Count|Value)", "kafka_server_$1_$2"
        ),
        BeanRule(
            r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_$1_$2_$3_total"
        ),
        BeanRule(
            r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
            "kafka_$1_$2_$3_total",
            {"topic": "$4"},
        ),
        BeanRule(
            r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+), partition=(.+)><>Count",
            "kafka_$1_$2_$3_total",
            {"topic": "$4", "partition": "$5"},
        ),
        BeanRule(
            r"kafka.(\w+)<type=(.+), name=(.+)><>(Count|Value)", "kafka_$1_$2_$3_$4"
        ),
        BeanRule(
            r"kafka.(\w+)<type=(.+), name=(.+), (\w+)=(.+)><>(Count|Value)",
            "kafka_$1_$2_$3_$6",
            {"$4": "$5"},
        ),
    ),
)

SPARK = BeanNaming(
    "spark",
    rules=(
        BeanRule(r"metrics<name=master.(.*)><>Value", "spark_master_$1"),
        BeanRule(r"metrics<name=worker.(.*)><>Value", "spark_worker_$1"),
        BeanRule(
            r"metrics<name=(.*).driver.(DAGScheduler|BlockManager).(.*)><>Value",
            "spark_driver_$2_$3",
            {"app_id": "$1"},
        ),
        BeanRule(
            r"metrics<name=(.*).driver.(.*).StreamingMetrics.streaming.(.*)><>Value",
            "spark_streaming_driver_$3",
            {"app_id": "$1", "app_name": "$2"},
        ),
        BeanRule(
            r"metrics<name=(.*)\.(.*).executor.(.*)><>Value",
            "spark_executor_$3",
            {"app_id": "$1", "executor_id": "$2"},
        ),
        BeanRule(
            r"metrics<name=application.(.*)\.([0-9]+)\.(.*)><>Value",
            "spark_application_$3",
            {"app_name": "$1", "app_start_epoch": "$2"},
        ),
    ),
)

ZOOKEEPER = BeanNaming(
    "zookeeper",
    rules=(
        BeanRule(
            r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d)><>(\w+)",
            "zookeeper_$2",
        ),
        BeanRule(
            r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d)><>(\w+)",
            "zookeeper_$3",
            {"replicaId": "$2"},
        ),
        BeanRule(
            r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d), name2=(\w+)><>(\w+)",
            "zookeeper_$4",
            {"replicaId": "$2", "memberType": "$3"},
        ),
        BeanRule(
            r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d), name2=(\w+), name3=(\w+)><>(\w+)",
            "zookeeper_$4_$5",
            {"replicaId": "$2", "memberType": "$3"},
        ),
    ),
)

CASSANDRA = BeanNaming(
    "cassandra",
    lower_metric_names=True,
    lower_label_names=True,
    rules=(
        BeanRule(
            r"org.apache.cassandra.metrics<type=(Connection|Streaming), scope=(\S*), name=(\S*)><>(Count|Value)",
            "cassandra_$1_$3",
            {"address": "$2"},
        ),
        BeanRule(
            r"org.apache.cassandra.metrics<type=(\S*)(?:, ((?!scope)\S*)=(\S*))?(?:, scope=(\S*))?, name=(\S*)><>(Count|Value)",
            "cassandra_$1_$5",
            {"$1": "$4", "$2": "$3"},
        ),
    ),
)

BEAN_NAMINGS = (KAFKA, SPARK, ZOOKEEPER, CASSANDRA)
