"""Complete jobs. Each takes ``(spark, folder)``, reads the tables stored in ``folder`` and returns a
DataFrame; jobs that also write tables put them under the session's output folder
(see ``flowlens.functions.storage``)."""
