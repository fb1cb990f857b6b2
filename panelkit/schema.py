"""Column names and schemas for the customer panel and related tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

CUSTOMER = "numero_de_cliente"
MONTH = "foto_mes"
KEYS = (CUSTOMER, MONTH)

CLASS = "clase_ternaria"
STAYS = "CONTINUA"
LEAVES_IN_ONE = "BAJA+1"
LEAVES_IN_TWO = "BAJA+2"

# Non-key fields of a monthly snapshot, in file order. The card fields come last and repeat for each card.
_ACCOUNT_FIELDS = """
    active_quarter cliente_vip internet cliente_edad cliente_antiguedad mrentabilidad mrentabilidad_annual
    mcomisiones mactivos_margen mpasivos_margen cproductos tcuentas ccuenta_corriente
    mcuenta_corriente_adicional mcuenta_corriente ccaja_ahorro mcaja_ahorro mcaja_ahorro_adicional
    mcaja_ahorro_dolares cdescubierto_preacordado mcuentas_saldo ctarjeta_debito ctarjeta_debito_transacciones
    mautoservicio ctarjeta_visa ctarjeta_visa_transacciones mtarjeta_visa_consumo ctarjeta_master
    ctarjeta_master_transacciones mtarjeta_master_consumo cprestamos_personales mprestamos_personales
    cprestamos_prendarios mprestamos_prendarios cprestamos_hipotecarios mprestamos_hipotecarios cplazo_fijo
    mplazo_fijo_dolares mplazo_fijo_pesos cinversion1 minversion1_pesos minversion1_dolares cinversion2
    minversion2 cseguro_vida cseguro_auto cseguro_vivienda cseguro_accidentes_personales ccaja_seguridad
    cpayroll_trx mpayroll mpayroll2 cpayroll2_trx ccuenta_debitos_automaticos mcuenta_debitos_automaticos
    ctarjeta_visa_debitos_automaticos mttarjeta_visa_debitos_automaticos ctarjeta_master_debitos_automaticos
    mttarjeta_master_debitos_automaticos cpagodeservicios mpagodeservicios cpagomiscuentas mpagomiscuentas
    ccajeros_propios_descuentos mcajeros_propios_descuentos ctarjeta_visa_descuentos mtarjeta_visa_descuentos
    ctarjeta_master_descuentos mtarjeta_master_descuentos ccomisiones_mantenimiento mcomisiones_mantenimiento
    ccomisiones_otras mcomisiones_otras cforex cforex_buy mforex_buy cforex_sell mforex_sell
    ctransferencias_recibidas mtransferencias_recibidas ctransferencias_emitidas mtransferencias_emitidas
    cextraccion_autoservicio mextraccion_autoservicio ccheques_depositados mcheques_depositados
    ccheques_emitidos mcheques_emitidos ccheques_depositados_rechazados mcheques_depositados_rechazados
    ccheques_emitidos_rechazados mcheques_emitidos_rechazados tcallcenter ccallcenter_transacciones
    thomebanking chomebanking_transacciones ccajas_transacciones ccajas_consultas ccajas_depositos
    ccajas_extracciones ccajas_otras catm_trx matm catm_trx_other matm_other ctrx_quarter tmobile_app
    cmobile_app_trx
""".split()
_CARDS = ("master", "visa")
_CARD_FIELDS = """
    delinquency status mfinanciacion_limite fvencimiento finiciomora msaldototal msaldopesos msaldodolares
    mconsumospesos mconsumosdolares mlimitecompra madelantopesos madelantodolares fultimo_cierre mpagado
    mpagospesos mpagosdolares fechaalta mconsumototal cconsumos cadelantosefectivo mpagominimo
""".split()

FEATURES = (
    *_ACCOUNT_FIELDS,
    *(f"{card}_{field}" for card in _CARDS for field in _CARD_FIELDS),
)


def is_monetary_feature(feature: str) -> bool:
    """Return whether a feature is monetary, meaning its name starts with ``m`` after any card prefix."""
    prefix, _, field = feature.partition("_")
    return (field if prefix in _CARDS else feature).startswith("m")


PANEL_SCHEMA = StructType(
    [StructField(CUSTOMER, LongType()), StructField(MONTH, IntegerType())]
    + [
        StructField(name, DoubleType() if is_monetary_feature(name) else IntegerType())
        for name in FEATURES
    ]
)

TABLE_SCHEMAS = {
    "customer_months": PANEL_SCHEMA,
    "extract_lines": "file_id bigint, line_no int, file_name string, delivered_at timestamp, raw_line string",
    "price_index": "foto_mes bigint, ipc double, dolar_oficial double, dolar_blue double, uva double",
    "model_runs": "model_id bigint, experimento string, semilla bigint, meta_modelo int",
    "model_scores": "model_id bigint, numero_de_cliente bigint, foto_mes int, prob double",
    "contact_lists": "numero_de_cliente bigint, foto_mes int, list_name string, predicted int",
    "segment_members": "numero_de_cliente bigint, foto_mes int, segment_no int",
}


def get_feature_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the feature column names in table order, omitting the keys, the class label and ``exclude``."""
    excluded_cols = {*KEYS, CLASS, *exclude}
    return [name for name in df.columns if name not in excluded_cols]
