"""Jobs: each function takes ``(spark, data_dir)``, reads the tables it needs from that folder
and returns its result as a DataFrame. They compose the operators in
:mod:`pointscope.operators`; jobs that land data also write their tables under the session's
reliable work folder (see :mod:`pointscope.runtime`)."""
