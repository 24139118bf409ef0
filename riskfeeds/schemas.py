"""Schemas for the providers' records and the customer report.

Keys are case-sensitive, and odd spellings such as ``describle``, ``overdue_replay_count`` and
``platform_Infos`` are part of the providers' formats.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()


def struct_type(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a struct type with the given string fields, followed by the explicitly typed fields."""
    fields = {**dict.fromkeys(string_fields, TEXT), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def map_type(value_type: DataType = TEXT) -> MapType:
    """Build a map type for a JSON object with dynamic keys."""
    return MapType(TEXT, value_type)


def prune_schema(schema: DataType, *paths: str) -> DataType:
    """Prune a schema to the given dotted paths; array elements need no path segment of their own.

    Spark does not prune a JSON schema shared by several columns, so each job declares the fields it reads and
    the parser skips the rest of the line.
    """
    if "" in paths:
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, *paths))
    paths_by_key = defaultdict(list)
    for path in paths:
        key, _, subpath = path.partition(".")
        paths_by_key[key].append(subpath)
    return struct_type(
        **{
            key: prune_schema(schema[key].dataType, *subpaths)
            for key, subpaths in paths_by_key.items()
        }
    )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def _fields_of_type(names: Iterable[str], data_type: DataType) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


# JA: activity across lenders. The look-back periods, shortest first, and the metrics of each period.
JA_PERIODS = _split_names("TJXX_3d TJXX_30d TJXX_60d TJXX_90d TJXX_180d TJXX")
JA_ACTIVITIES = _split_names("reg app loan rej")
JA_METRICS = _split_names("""
    regtimes regplatforms reglasttime regfirsttime
    regtimes_bank regplatforms_bank reglasttime_bank regfirsttime_bank
    regtimes_nonbank regplatforms_nonbank reglasttime_nonbank regfirsttime_nonbank
    apptimes appplatforms appmoney applasttime appfirsttime
    apptimes_bank appplatforms_bank appmoney_bank applasttime_bank appfirsttime_bank
    apptimes_nonbank appplatforms_nonbank appmoney_nonbank applasttime_nonbank appfirsttime_nonbank
    loantimes loanplatforms loanmoney loanfirsttime loanlasttime
    loantimes_bank loanplatforms_bank loanmoney_bank loanfirsttime_bank loanlasttime_bank
    loantimes_nonbank loanplatforms_nonbank loanmoney_nonbank loanfirsttime_nonbank loanlasttime_nonbank
    rejtimes rejplatforms rejfirsttime rejlasttime
    rejtimes_bank rejplatforms_bank rejfirsttime_bank rejlasttime_bank
    rejtimes_nonbank rejplatforms_nonbank rejfirsttime_nonbank rejlasttime_nonbank
""")
JA_STATS = struct_type(**_fields_of_type(JA_PERIODS, struct_type(*JA_METRICS)))
JA_PAYLOAD = struct_type(
    ISPNUM=struct_type("province", "city", "isp"),
    RSL=ArrayType(struct_type("IFT", RS=struct_type("code", "desc"))),
    ECL=ArrayType(struct_type("code", "IFT")),
)
JA_ENVELOPE = _split_names("msg realName code idCard mobile")
JA_RESPONSE = struct_type(*JA_ENVELOPE, data=JA_PAYLOAD)

# TZ: credit report per phone. Metrics for the three slice types and for sections.
TZ_EVENT_SUMS = _split_names("""
    apply_request_sum apply_reject_sum verif_sum register_sum repay_fail_sum repay_remind_sum
    overdue_sum loan_offer_sum overdue_repay_sum
""")
TZ_PLATFORM_COUNTS = _split_names("""
    apply_request_count repay_fail_count apply_reject_count verif_count repay_remind_count
    loan_offer_count overdue_count overdue_replay_count register_count
""")
TZ_LEVELS = _split_names("""
    max_repay_amount_level ave_apply_request_amount_level max_overdue_amount_level
    ave_overdue_repay_amount_level ave_loan_offer_amount_level max_overdue_delay_level
    max_overdue_repay_amount_level max_loan_offer_amount_level ave_overdue_repay_delay_level
    max_apply_request_amount_level ave_overdue_amount_level ave_repay_amount_level
    ave_overdue_delay_level max_overdue_repay_delay_level
""")
TZ_SECTION_COUNTS = _split_names("""
    apply_request_count repay_fail_count verif_count overdue_count register_count overdue_repay_count
    apply_reject_count repay_remind_count loan_offer_count
""")
TZ_SECTION_LEVELS = _split_names("""
    overdue_repay_maxdelay_level overdue_repay_average_level overdue_average_level
    repay_remind_average_level apply_request_average_level repay_fail_average_level
    overdue_maxdelay_level loan_offer_average_level
""")
TZ_BASIC_INFO = _split_names(
    "name idcard idcard_location phone_number phone_number_location operator_type"
)
TZ_CREDIT = struct_type(
    eveSums=ArrayType(struct_type("slice_name", **_fields_of_type(TZ_EVENT_SUMS, INT))),
    platform_Infos=ArrayType(
        struct_type("slice_name", **_fields_of_type(TZ_PLATFORM_COUNTS, INT))
    ),
    refInfos=ArrayType(struct_type("slice_name", *TZ_LEVELS)),
    sections=ArrayType(
        struct_type(
            "section_name",
            **_fields_of_type(TZ_SECTION_COUNTS, INT),
            **_fields_of_type(TZ_SECTION_LEVELS, TEXT)
        )
    ),
)
TZ_PAYLOAD = struct_type(
    "version",
    score_s=INT,
    score_l=INT,
    report_info=struct_type("time", "report_no"),
    basic_info=struct_type(*TZ_BASIC_INFO),
    mb_infos=ArrayType(struct_type("phone_number", "describle", credit_info=TZ_CREDIT)),
    relationPhone_infos=ArrayType(
        struct_type(
            "phone_number", "phone_number_location", "operator_type", "recent_time"
        )
    ),
)
TZ_ENVELOPE = _split_names("msg realName code idCard mobile token")
TZ_RESPONSE = struct_type(*TZ_ENVELOPE, data=TZ_PAYLOAD)

# BR: loan intent. Each sub-document, and each level of the application tree, may arrive as a JSON-encoded string.
BR_PERIODS = _split_names("d7 d15 m1 m3 m6 m12 fst lst")
BR_MATCHES = _split_names("id cell")
BR_RULE_CODES = _split_names("QJF076 QJF077")
BR_STRATEGY_FIELDS = _split_names(
    "product_type strategy_version final_decision strategy_id product_name platform scene"
)
BR_STRATEGY = struct_type(*BR_STRATEGY_FIELDS, Rule=struct_type("decision", "weight"))
BR_HIT = struct_type("weight", "name_rule")
BR_RULE = struct_type(
    result=struct_type("final_decision", "final_weight"),
    hit_rules=struct_type(
        ruleapplyloan=struct_type(**_fields_of_type(BR_RULE_CODES, BR_HIT))
    ),
)
BR_FLAG = struct_type("applyloanstr", "riskstrategy", "ruleapplyloan")
BR_APPLICATIONS = struct_type(
    **_fields_of_type(
        BR_PERIODS, struct_type(**_fields_of_type(BR_MATCHES, map_type(map_type())))
    )
)
BR_ENVELOPE = _split_names("realName code swift_number idCard mobile")
BR_RESPONSE = struct_type(
    *BR_ENVELOPE,
    RiskStrategy=BR_STRATEGY,
    ApplyLoanStr=BR_APPLICATIONS,
    Rule=BR_RULE,
    Flag=BR_FLAG
)

# Columns selected from BR's two flat feeds.
BR_INTENT_METRICS = _split_names("""
    als_m12_cell_nbank_night_allnum als_lst_cell_nbank_consnum als_m12_id_nbank_cf_orgnum
    als_m12_id_nbank_max_monnum als_m12_cell_bank_tra_orgnum als_lst_cell_nbank_inteday
""")
BR_INTENT_COLUMNS = BR_INTENT_METRICS + _split_names(
    "rs_Rule_decision rs_product_type rs_scene rs_product_name"
)
BR_SPECIAL_LIST_COLUMNS = _split_names(
    "rs_product_name swift_number code flag_specialList_c rs_strategy_id"
)

# Customer report columns, in CSV field order.
JA_FEATURES = _split_names("regfirsttime")
TZ_FEATURES = _split_names("loan_offer_sum verif_count ave_repay_amount_level")
BR_FEATURES = _split_names(
    "tot_mons_str oth_orgnum_str m12_nsloan_orgnum_str m12_night_allnum_str"
)
REPORT_FEATURES = JA_FEATURES + TZ_FEATURES + BR_FEATURES
REPORT_COLUMNS = ("realName", "idCard", *REPORT_FEATURES)
REPORT = struct_type(*REPORT_COLUMNS)
