"""Food service pipeline: four topics of JSON events, parsed into silver and modelled as a star schema in gold."""
