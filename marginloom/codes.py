"""ERP code values shared across jobs."""

# sale_docs.doc_type
REPLACEMENT = 3407873
INVOICE = 3407874
ACCOMPANYING_INVOICE = 3407875
CREDIT_NOTE = 3407876
CUSTOMER_RETURN = 3407877
RECEIPT = 3407878
# The document types that can bill an order or a shipment.
BILLING_DOC_TYPES = (INVOICE, RECEIPT)
# sale_docs.credit_group of credit notes that reverse the sale; all others are price adjustments only.
REVERSAL_CREDIT_GROUPS = ("A", "I", "C")
# sale_docs.project_code of goods shipped as photography samples.
PHOTO_SAMPLES = "7"

# purchase_docs.doc_type
SUPPLIER_DELIVERY_NOTE = 9830400
PURCHASE_INVOICE = 9830401

# stock_entries.movement_type
PURCHASE = 2032533505
SHIPMENT = 2032533506
ADJUSTMENT = 2032533507
INTERNAL_TRANSFER = 2032533508
RETURN_TO_STOCK = 2032533509

# stock_entries.reason
GOODS_RECEIPT = "KLACQ-OA"
EXCHANGE_DIFFERENCE = "ACQ-VALD"
FULFILMENT_ARRIVAL = "CAR-AMA"
STOCK_INCREASES = ("KLRI-P-A", "RI-POS")
STOCK_DECREASES = ("KLRI-N-A", "RI-NEG", "KLR-FORA")

# Document types used in cross_references and in ledger_lines.ref_type.
REF_STOCK_ENTRY = 27066370
REF_DELIVERY_NOTE = 27066383
REF_INVOICE = 27066387
REF_CREDIT_NOTE = 27066389
REF_RECEIPT = 27066391
REF_PURCHASE_INVOICE = 27066402

# parties.party_type
CUSTOMER = 3211264
SUPPLIER = 3211265

# Customers that need special handling.
SISTER_COMPANIES = ("GROUPFR", "GROUPDE", "GROUPES")
FULFILMENT_WAREHOUSE = "70209"
KEY_ACCOUNT = "B2B0415"

# The item code used for freight lines, and the item types classified as packaging.
FREIGHT_ITEM = "SPESEDITRASPORTO"
PACKAGING_TYPES = ("997", "999")

# Categories of sold items.
GOODS = "MERCE"
SERVICE = "SERVIZIO"
OTHER_ITEM = "ALTRO"

# The ISO code of the company's country, and the destination areas.
HOME_COUNTRY = "IT"
DOMESTIC = "ITALIA"
ABROAD = "ESTERO"

# WILDCARD matches any value in a rule; UNKNOWN is the placeholder for missing values in reports.
WILDCARD = "*"
UNKNOWN = "(n/d)"
