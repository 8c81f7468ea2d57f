"""Jobs that compose the operators into pipelines and write their outputs."""
