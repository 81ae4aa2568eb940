"""Well-known ids of the graph schema and the fixed type codes.

The knowledge graph describes its own schema with entities and relations;
these ids are the fixed anchors of that schema.  They are plain options of
every query that uses them, defaulting to the values below.
"""

# Well-known entity, property and relation-type ids of the graph schema.
NAME = "a126ca53-0c8e-48d5-b888-82c734c38935"
DESCRIPTION = "9b1f76ff-9711-404c-861e-59dc3fa7d037"
TYPES = "8f151ba4-de20-4e3c-9cb4-99ddf96f48f1"
SPACE_TYPE = "362c1dbd-dc64-44bb-a3c4-652f38a642d7"
TYPE = "e7d737c5-3676-4c60-9fa1-6aa64a8c90ad"
PROPERTIES = "01412f83-8189-4ab1-8365-65c7fd358cc1"
RENDERABLE_TYPE = "2316bbe1-c76f-4635-83f2-3e03b4f1fe46"
UNIT = "11b06581-20d3-41ea-b570-2ef4ee0a4ffd"
FORMAT = "396f8c72-dfd0-4b57-91ea-09c1b9321b2f"
RELATION_VALUE_TYPE = "9eea393f-17dd-4971-a62e-a603e8bfec20"

# Data type names, indexed by their code 0 to 5.
DATA_TYPES = ("String", "Number", "Boolean", "Time", "Point", "Relation")

# The seven op kinds of an edit.
OP_KINDS = (
    "UPDATE_ENTITY",
    "UNSET_ENTITY_VALUES",
    "CREATE_PROPERTY",
    "CREATE_RELATION",
    "UPDATE_RELATION",
    "UNSET_RELATION_FIELDS",
    "DELETE_RELATION",
)

# Network id that prefixes an address when a space id is derived from it.
DEFAULT_NETWORK = "KJjKetFsGVSbw9qFpRzRSy"

POSITION = ("block_number", "log_index")
