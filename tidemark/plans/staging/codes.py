"""Source system codes used to classify rows."""

from tidemark.operators.attributes import Attribute, AttributeTable

# Value of person.per_or_bus_flg.
BUSINESS = "B"

# Source systems used for party key lookups, and the one whose master rows are refreshed.
KEY_SYSTEMS = (3, 4, 5)
MASTER_SYSTEM = 3

# Values of person_child.type_cd.
REGISTRATION_ID = "COREG"
TRADING_NAME = "DBA"
INSOLVENCY_CASE = "CM-INSOLVNCY"

# Person and case attributes.
VAT = Attribute("vat", "CM-VATRN", "adhoc_char_val")
EMPLOYEES = Attribute("employees", "CM-NOEMP", "adhoc_char_val")
TYPE = Attribute("type", "CM-EPMTY", "char_val")
INDUSTRY = Attribute("sic", "CM-SIC", "char_val_fk1")
PARENT = Attribute("parent", "CM-PARNT", "char_val_fk1")
INSOLVENCY_DATE = "CM-INSDT"

# Crosswalk domain and source system for organisation types.
TYPE_DOMAIN = "OrganisationTypeCode"
TYPE_SOURCE_SYSTEM = "CCnB"

# Service providers are encoded as ROLE|ID; ids with the reserved prefix are not providers.
CODE_SEPARATOR = "|"
PROVIDER_ROLES = ("CM-DATAC", "CM-DATAA", "CM-MTROP")
RESERVED_PREFIX = "ZZ"

PERSON_ATTRIBUTES = AttributeTable(
    entity="per_id",
    code="char_type_cd",
    effective="effdt",
    deleted="deleteflag",
    modified="modifiedon",
    attributes=(VAT, EMPLOYEES, TYPE, INDUSTRY),
)
